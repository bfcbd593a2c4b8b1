"""Jobs: functions of ``(spark, root)`` that read the tables under ``root``,
run the operators and, where a job publishes something, write it under the
cluster's shared folder (``spark.checkpoint.dir``)."""
