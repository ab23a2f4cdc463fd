"""End-to-end jobs over the tables of one folder. Every job is ``job(spark, folder) -> DataFrame``;
jobs that deliver to a sink write into a fresh folder under the session's shared folder and return
what the sink holds."""
