"""Jobs: each reads the input tables below a folder, composes operators and writes its stages.

Every job is a function ``job(spark, tables_dir, **parameters) -> DataFrame``
whose parameters default to the values the deployed pipeline uses.  Stages,
quarantines, topics and checkpoints go below the cluster's shared folder
named by ``spark.checkpoint.dir`` (see :mod:`marketflow.session`).
"""
