"""Incremental maintenance of datasets as source rows arrive.

Every batch adds a folder of its own to a stored table (:mod:`ourives.streaming.batch_folders`), so a
batch repeated after a stop or an executor loss changes nothing.
"""
