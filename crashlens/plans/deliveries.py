"""What changed between two full deliveries of the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schema as S
from crashlens.plans.breakdowns import PERSON_KEY, UNIT_KEY

#: The compared tables and the columns that identify their rows.
DELIVERY_KEYS = {"units": UNIT_KEY, "persons": PERSON_KEY}


def table_differences(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``change`` and ``changed_columns`` of every row that was added, removed or changed.

    Both deliveries are laid over each other and grouped by key, so each is shuffled once and repeated rows are combined before
    that. If rows with one key differ within a delivery, the greatest of them stands for all. NULL equals NULL and nothing else.
    A column that only one delivery has counts as NULL in the other.
    """
    columns = sorted((set(old.columns) | set(new.columns)) - set(keys))
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    row = F.struct(*columns)
    sides = both.groupBy(*keys).agg(F.max(F.when(~F.col("_new"), row)).alias("before"), F.max(F.when(F.col("_new"), row)).alias("after"))
    differing = F.array_compact(
        F.array(*(F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in columns))
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    return (
        sides.withColumn("changed_columns", differing).withColumn("change", change).where("change IS NOT NULL")
        .select(*keys, "change", F.when(F.col("change") == "changed", F.col("changed_columns")).alias("changed_columns"))
    )


def delivery_differences(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The differences of units and persons in one table; ``PRSN_NBR`` is NULL for units."""
    units, persons = (
        table_differences(old[table], new[table], keys).withColumn("table_name", F.lit(table)) for table, keys in DELIVERY_KEYS.items()
    )
    return persons.unionByName(units, allowMissingColumns=True).select(
        "table_name", "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "change", "changed_columns"
    )


def _differences_sql(table: str, keys: list[str]) -> str:
    columns = sorted(set(S.SCHEMAS[table].names) - set(keys))
    names = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in columns)
    person = "PRSN_NBR" if "PRSN_NBR" in keys else "CAST(NULL AS INTEGER) AS PRSN_NBR"
    return f"""
SELECT '{table}' AS table_name, CRASH_ID, UNIT_NBR, {person},
       CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.here AND n.here THEN list_filter([{names}], lambda c: c IS NOT NULL) END AS changed_columns
FROM (SELECT DISTINCT *, true AS here FROM old_{table}) o FULL JOIN (SELECT DISTINCT *, true AS here FROM new_{table}) n
  USING ({", ".join(keys)})
WHERE o.here IS NULL OR n.here IS NULL OR len(list_filter([{names}], lambda c: c IS NOT NULL)) > 0"""


#: :func:`delivery_differences` of the tables ``old_units``, ``new_units``, ``old_persons`` and ``new_persons``.
DELIVERY_DIFFERENCES_SQL = " UNION ALL ".join(_differences_sql(table, keys) for table, keys in DELIVERY_KEYS.items())
