"""Declared schemas of the raw extract, the answer key and the seed tables.

Every landing column is nullable: the extract is dirty and nothing is
rejected on load.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
PREMIUM = DecimalType(18, 4)
RATE = DecimalType(18, 8)
# Exact sum of many money amounts.
MONEY_SUM = DecimalType(28, 2)

LINEAGE = [
    StructField("_loaded_at", TimestampType(), True),
    StructField("_source_file", StringType(), True),
]


def _schema(*fields: tuple[str, object], lineage: bool = True) -> StructType:
    cols = [StructField(name, dtype, True) for name, dtype in fields]
    return StructType(cols + (LINEAGE if lineage else []))


CLAIMS_HEADER = _schema(
    ("claim_id", StringType()),
    ("account_id", StringType()),
    ("rating_group", StringType()),
    ("accident_year", IntegerType()),
    ("accident_date", DateType()),
    ("report_date", DateType()),
    ("close_date", DateType()),
    ("status", StringType()),
)

CLAIMS_TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("claim_id", StringType()),
    ("transaction_date", DateType()),
    ("transaction_type", StringType()),
    ("amount", StringType()),
)

EARNED_PREMIUM = _schema(
    ("account_id", StringType()),
    ("accident_year", IntegerType()),
    ("rating_group", StringType()),
    ("earned_premium_000", PREMIUM),
)

RATE_CHANGES = _schema(
    ("account_id", StringType()),
    ("accident_year", IntegerType()),
    ("rating_group", StringType()),
    ("rate_change", RATE),
)

ISSUE_LOG = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("key", StringType(), True),
        StructField("issue_type", StringType(), True),
        StructField("detail", StringType(), True),
        StructField("_loaded_at", TimestampType(), True),
    ]
)

ASSUMPTIONS_BY_GROUP = _schema(
    ("rating_group", StringType()),
    ("plan_loss_ratio", DoubleType()),
    ("ext_tail_factor", DoubleType()),
    ("expense_ratio", DoubleType()),
    lineage=False,
)

ASSUMPTIONS_GLOBAL = _schema(
    ("parameter", StringType()), ("value", DoubleType()), ("note", StringType()), lineage=False
)

CLAIMS_HANDLERS = _schema(
    ("handler_id", StringType()),
    ("name", StringType()),
    ("email", StringType()),
    ("role", StringType()),
    ("assigned_rating_group", StringType()),
    lineage=False,
)

RATING_GROUPS = _schema(
    ("rating_group", StringType()), ("label", StringType()), ("description", StringType()), lineage=False
)

DEVELOPMENT_AGES = _schema(("dev_age_months", IntegerType()), ("sequence_order", IntegerType()), lineage=False)

RUN_REGISTRY = _schema(
    ("run_id", StringType()),
    ("invocation_id", StringType()),
    ("trend_source", StringType()),
    ("run_timestamp", TimestampType()),
    ("label", StringType()),
    ("is_promoted", BooleanType()),
    lineage=False,
)

# What earlier runs stored, and the decisions that made one of them the official run.
STORED_RESULTS = _schema(
    ("run_id", StringType()),
    ("account_id", StringType()),
    ("rating_group", StringType()),
    ("accident_year", IntegerType()),
    ("method", StringType()),
    ("scenario", StringType()),
    *[(name, DoubleType()) for name in ("paid_to_date", "ultimate", "reserve", "loss_ratio", "expense_ratio", "combined_ratio")],
    lineage=False,
)

STORED_VALUATIONS = _schema(
    ("run_id", StringType()),
    ("account_id", StringType()),
    ("booked_method", StringType()),
    ("scenario", StringType()),
    *[
        (name, DoubleType())
        for name in (
            "inflation_shock", "stressed_reserve", "booked_reserve", "attachment", "exhaustion", "adc_limit", "premium", "recovery", "net_benefit",
        )
    ],
    lineage=False,
)

STORED_PARAMETERS = _schema(
    ("run_id", StringType()),
    ("parameter_name", StringType()),
    ("account_id", StringType()),
    ("rating_group", StringType()),
    ("value", DoubleType()),
    lineage=False,
)

PROMOTION_LOG = _schema(("promotion_seq", LongType()), ("run_id", StringType()), ("promoted_at", TimestampType()), lineage=False)

# The four raw extract tables, by name.
RAW_TABLES = {
    "claims_header": CLAIMS_HEADER,
    "claims_transactions": CLAIMS_TRANSACTIONS,
    "earned_premium": EARNED_PREMIUM,
    "rate_changes": RATE_CHANGES,
}

ALL_TABLES = {
    **RAW_TABLES,
    "issue_log": ISSUE_LOG,
    "assumptions_by_group": ASSUMPTIONS_BY_GROUP,
    "assumptions_global": ASSUMPTIONS_GLOBAL,
    "claims_handlers": CLAIMS_HANDLERS,
    "rating_groups": RATING_GROUPS,
    "development_ages": DEVELOPMENT_AGES,
    "run_registry": RUN_REGISTRY,
    "stored_results": STORED_RESULTS,
    "stored_valuations": STORED_VALUATIONS,
    "stored_parameters": STORED_PARAMETERS,
    "promotion_log": PROMOTION_LOG,
}
