"""Incremental updates of stored tables as exports arrive, without a full rebuild.

Every job commits all its tables in one transaction and is idempotent: reprocessing the same exports
produces the same tables. An interrupted job can simply be rerun.
"""
