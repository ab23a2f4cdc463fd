"""Relational sink over JDBC.

``append_idempotent`` writes a batch to a staging table and then moves it into the target in one
database transaction, guarded by the batch id, so a replayed batch appends nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_idempotent(df: DataFrame, url: str, table: str, properties: dict, batch_id: int,
                      batch_column: str = "batch_id") -> None:
    """Append ``df`` to ``table`` once per ``batch_id``, however often the batch is delivered."""
    spark = df.sparkSession
    stage = f"{table}_stage_{batch_id}"
    staged = df.withColumn(batch_column, F.lit(batch_id).cast("bigint"))
    staged.limit(0).write.mode("append").jdbc(url, table, properties=properties)
    staged.write.mode("overwrite").jdbc(url, stage, properties=properties)
    columns = ", ".join(staged.columns)
    statement = (f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {stage} "
                 f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {batch_column} = {batch_id})")
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.executeUpdate(f"DROP TABLE {stage}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
