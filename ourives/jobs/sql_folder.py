"""Datasets defined as Spark SQL files.

Each ``*.sql`` file in a folder is one dataset named after the file. A statement sees the source
tables as views under their names, holding one tenant's rows, and its result becomes that
tenant's snapshot, like those of the built-in datasets.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ourives.jobs.build import all_tenants, default_run_log, snapshot_path
from ourives.jobs.runlog import append_run_log, error_text, log_frame
from ourives.sources.fs import FileSystem
from ourives.sources.schemas import SOURCE_TABLES
from ourives.sources.snapshots import add_version, new_run_id
from ourives.sources.tables import SourceTables


def load_sql_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Dataset name -> SQL text for every ``*.sql`` file, in name order."""
    fs = FileSystem(spark)
    return {e.name.removesuffix(".sql"): fs.read_text(e.path)
            for e in sorted(fs.children(folder), key=lambda e: e.name)
            if not e.is_dir and e.name.endswith(".sql")}


def build_sql_folder(spark: SparkSession, src: SourceTables, folder: str, base: str,
                     tenants: list[str] | None = None, run_log: str | None = None) -> DataFrame:
    """Run every SQL file of ``folder`` for every tenant into ``{base}/{tenant}/{file name}``.

    A failed statement keeps that tenant's previous snapshot and stops nothing else. Returns the
    rows appended to the run log, one for each tenant and file.
    """
    fs, run_id, files = FileSystem(spark), new_run_id(), load_sql_files(spark, folder)
    staging = f"{base.rstrip('/')}/_staging/{run_id}"

    def write(tenant: str, name: str, df: DataFrame, staged: str) -> dict:
        start = time.time()
        try:
            df.write.parquet(staged)
            rows = spark.read.schema(df.schema).parquet(staged).count()
            add_version(fs, staged, snapshot_path(base, tenant, name))
            result = {"rows": rows, "cols": len(df.columns), "status": "success"}
        except Exception as e:
            result = {"rows": 0, "cols": 0, "status": "failed", "error": error_text(e)}
        return {"tenant": tenant, "dataset": name, "seconds": time.time() - start, **result}

    readable = [t for t in SOURCE_TABLES if src.readable(t)]
    log, running = [], []
    session = spark.newSession()  # the caller's own views stay as they are
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            for i, tenant in enumerate(all_tenants(src) if tenants is None else tenants):
                own = src.for_tenants([tenant])
                for t in readable:  # global views are the ones that another session can see
                    own[t].createOrReplaceGlobalTempView(f"{t}_{run_id}")
                    session.sql(f"CREATE OR REPLACE TEMPORARY VIEW {t} AS SELECT * FROM global_temp.{t}_{run_id}")
                for j, (name, text) in enumerate(files.items()):
                    try:  # resolved here, while the views are this tenant's
                        df = session.sql(text)
                    except Exception as e:
                        log.append({"tenant": tenant, "dataset": name, "rows": 0, "cols": 0,
                                    "seconds": 0.0, "status": "failed", "error": error_text(e)})
                    else:
                        running.append(pool.submit(inheritable_thread_target(spark)(write), tenant,
                                                   name, df, f"{staging}/{i}-{j}"))
        log += [r.result() for r in running]
    finally:
        for t in readable:
            spark.catalog.dropGlobalTempView(f"{t}_{run_id}")
        if fs.exists(staging):
            fs.delete_tree(staging)
    result = log_frame(spark, [{**r, "run_id": run_id, "phase": "build"} for r in log])
    append_run_log(result, run_log or default_run_log(base))
    return result.drop("phase")
