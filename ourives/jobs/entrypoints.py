"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``{folder}/{table}.parquet``) and runs a whole job end to end: it builds the
snapshots it needs into a fresh work folder below the cluster's shared
checkpoint directory (``spark.checkpoint.dir``) and returns the job's result
table. They are meant for scheduled runs and smoke checks of a deployment.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.jobs import build as build_jobs
from ourives.jobs import publish as publish_jobs
from ourives.jobs.runlog import column_fill, read_run_log, run_summary
from ourives.session import shared_work_dir
from ourives.sources.storage import dataset_manifest, file_listing
from ourives.sources.tables import SourceTables

# Folder name of the published tree type used by the ready-made jobs.
PUBLISH_TYPE = "datasets"


def work_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_work_dir(spark)}/ourives-work/{job}-{uuid.uuid4().hex[:12]}"


def _tenants(src: SourceTables) -> list[str]:
    presence = build_jobs.tenants_by_table(src, ["movement_lines"])
    return sorted(presence["movement_lines"])


def _built(spark, folder, job, first_tenant_only=False):
    src = SourceTables.from_folder(spark, folder)
    work = work_folder(spark, job)
    base = f"{work}/snapshots"
    log = build_jobs.build_all_tenants(spark, src, base, _tenants(src)[:1] if first_tenant_only else None)
    return src, work, base, log


def build_all_tenants_query(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder, "build-all")[3].drop("phase")


def build_one_tenant_query(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the tenant with the most movement lines, then publishes it."""
    src = SourceTables.from_folder(spark, folder)
    top = (src["movement_lines"].groupBy("tenant").count()
           .orderBy(F.desc("count"), "tenant").first()["tenant"])
    work = work_folder(spark, "build-one")
    return build_jobs.build_one_tenant(spark, src, f"{work}/snapshots", top, publish=True,
                                       destination=f"{work}/published", type_=PUBLISH_TYPE)


def build_and_publish_bucket_query(spark: SparkSession, folder: str) -> DataFrame:
    src = SourceTables.from_folder(spark, folder)
    tenant = _tenants(src)[0]
    return build_jobs.build_and_publish_bucket(spark, src, tenant,
                                               f"{work_folder(spark, 'bucket')}/buckets")


def publish_tree_query(spark: SparkSession, folder: str) -> DataFrame:
    _, work, base, _ = _built(spark, folder, "publish-tree")
    return publish_jobs.publish_tree(spark, base, f"{work}/published", PUBLISH_TYPE)


def verify_publish_query(spark: SparkSession, folder: str) -> DataFrame:
    _, work, base, _ = _built(spark, folder, "verify")
    publish_jobs.publish_tree(spark, base, f"{work}/published", PUBLISH_TYPE)
    return publish_jobs.verify_publish(spark, base, f"{work}/published", PUBLISH_TYPE)


def run_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    _, work, base, _ = _built(spark, folder, "summary")
    publish_jobs.publish_tree(spark, base, f"{work}/published", PUBLISH_TYPE)
    return run_summary(read_run_log(spark, build_jobs.default_run_log(base)))


def column_fill_query(spark: SparkSession, folder: str) -> DataFrame:
    """How full every column of every tenant's datasets is, as observed while they were written."""
    _, _, base, _ = _built(spark, folder, "column-fill")
    return column_fill(read_run_log(spark, build_jobs.default_run_log(base))).drop("run_id")


def _buckets(spark, folder, job):
    src, work, base, _ = _built(spark, folder, job)
    root = f"{work}/buckets"
    tenants = _tenants(src)
    publish_jobs.publish_buckets(spark, base, tenants, root)
    return src, work, base, root, tenants


def publish_bucket_query(spark: SparkSession, folder: str) -> DataFrame:
    src, work, base, _ = _built(spark, folder, "publish-bucket", True)
    return publish_jobs.publish_bucket(spark, base, _tenants(src)[0], f"{work}/buckets")


def read_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    src, work, base, _ = _built(spark, folder, "read-snapshot", True)
    tenant = _tenants(src)[0]
    root = f"{work}/buckets"
    publish_jobs.publish_bucket(spark, base, tenant, root, "sales")
    return publish_jobs.read_snapshot(spark, root, build_jobs.bucket_name(tenant), "sales")


def read_snapshots_glob_query(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, root, tenants = _buckets(spark, folder, "read-glob")
    return publish_jobs.read_snapshots_glob(spark, root,
                                            [build_jobs.bucket_name(t) for t in tenants], "store*")


def file_listing_query(spark: SparkSession, folder: str) -> DataFrame:
    _, _, base, _ = _built(spark, folder, "listing")
    return file_listing(spark, base)


def dataset_manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    _, _, base, _ = _built(spark, folder, "manifest")
    return dataset_manifest(spark, base, {"source": "erp", "built": dt.date.today().isoformat()})
