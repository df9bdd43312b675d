"""Writes small made-up input tables; columns that a test doesn't name are null."""

from labwise.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables):
    """Each table is a line of column names and its rows."""
    for name, (columns, *rows) in tables.items():
        names = columns.split()
        complete = [tuple(dict(zip(names, row)).get(c) for c in SCHEMAS[name].fieldNames()) for row in rows]
        spark.createDataFrame(complete, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    """The rows as tuples, with fractions rounded."""
    found = df.select(*columns) if columns else df
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in found.collect()]
