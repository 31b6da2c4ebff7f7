"""Test data builders. All IDs, names and phone numbers in the tests are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.sources.schemas import SCHEMAS

parse_date = date.fromisoformat
parse_datetime = datetime.fromisoformat

_ids = count(1)


@cache
def _get_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl, ddl)))


def make_df(spark: SparkSession, schema: str, data: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a source table name or a DDL string."""
    arrow_schema = _get_arrow_schema(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), SCHEMAS.get(schema, schema)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class Extract:
    """A test input directory. Every source table starts empty, and `add` appends one Parquet file per given table."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._files = count()
        self.add(**dict.fromkeys(SCHEMAS, ()))

    def add(self, **tables) -> "Extract":
        for name, records in tables.items():
            table_dir = Path(self.path) / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(list(records), _get_arrow_schema(name)),
                table_dir / f"{next(self._files)}.parquet",
            )
        return self


def make_leg(loan_id: str, on: str, account: str, debit=0, credit=0, **columns) -> dict:
    """Build a ledger leg posted on the date `on`, with IDs that sort after those of all previously built legs."""
    leg_id = next(_ids)
    return {
        "id": leg_id,
        "lan_id": f"account of {loan_id}",
        "sublan_id": loan_id,
        "entry_date": parse_date(on),
        "entry_timestamp": parse_datetime(on),
        "txn_set": "Other",
        "txn_set_id": f"T{leg_id:09d}",
        "entry_set": "Other",
        "entry_set_id": f"E{leg_id:09d}",
        "account": account,
        "head": "Loan Account",
        "debit": Decimal(debit),
        "credit": Decimal(credit),
    } | columns


def make_instalment_legs(
    loan_id: str, on: str, principal: int, interest: int
) -> list[dict]:
    """Build the legs that bill an instalment and transfer it to the instalment dues account."""
    billing_fields = {"txn_set": "Monthly Instalment", "entry_set": "Instalment"}
    total = principal + interest
    return [
        make_leg(
            loan_id,
            on,
            "Loan Account Monthly Instalment",
            debit=total,
            **billing_fields,
        ),
        make_leg(
            loan_id, on, "Loan Account Principal", credit=principal, **billing_fields
        ),
        make_leg(
            loan_id,
            on,
            "Monthly Interest(EMI)",
            credit=interest,
            head="Interest Income",
            **billing_fields,
        ),
        make_leg(loan_id, on, "Loan Account Monthly Instalment", credit=total),
        make_leg(loan_id, on, "Loan Account Instalment Dues", debit=total),
    ]


def make_receipt_legs(loan_id: str, on: str, amount: int) -> list[dict]:
    """Build the legs for a payment against instalment dues."""
    return [
        make_leg(
            loan_id,
            on,
            "Collection Account",
            debit=amount,
            head="Bank",
            entry_set="Receipt",
        ),
        make_leg(
            loan_id,
            on,
            "Loan Account Instalment Dues",
            credit=amount,
            entry_set="Receipt",
        ),
    ]


def make_attribute_rows(
    object_id: str,
    coll_id: str,
    coll_type: str = "form",
    stamp: str = "2021-01-01",
    **values,
) -> list[dict]:
    """Build one attribute row per key-value pair in `values`."""
    common_fields = {
        "object_id": object_id,
        "coll_id": coll_id,
        "coll_type": coll_type,
        "stamp": parse_datetime(stamp),
    }
    return [
        common_fields | {"meta_key": key, "meta_value": value}
        for key, value in values.items()
    ]


def make_application_rows(lapp_id: str, **values) -> list[dict]:
    """Build an application's attribute rows, including one for its `lapp_id`."""
    return make_attribute_rows(lapp_id, "lapp", lapp_id=lapp_id, **values)


def make_event(
    lapp_id: str | None,
    event_time: str | None,
    stage: str | None = None,
    kind: str = "lapp_status_change",
    **columns,
) -> dict:
    """Build an event log row with a higher ID than all previously built rows."""
    timestamps = {"process_dt": event_time and parse_datetime(event_time)}
    return (
        {
            "id": next(_ids),
            "lapp_id": lapp_id,
            "process_type": kind,
            "process_stage": stage,
        }
        | timestamps
        | columns
    )


def make_change_queue_rows(object_type: str, *object_ids: str) -> list[dict]:
    """Build one change queue row per object ID."""
    return [
        {
            "id": next(_ids),
            "object_id": key,
            "activity": "changed",
            "object_type": object_type,
        }
        for key in object_ids
    ]


def make_post_change(post_id: int, op: str, event_time: str, **columns) -> dict:
    """Build a row of the post CDC feed."""
    timestamps = {
        "changed_at": parse_datetime(event_time),
        "post_date": parse_datetime(event_time),
    }
    return (
        {"change_id": next(_ids), "op": op, "post_id": post_id, "post_type": "post"}
        | timestamps
        | columns
    )
