"""Jobs on people across all tables that hold their contact details."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse.operators import people as PE
from meetinghouse.plans.common import table
from meetinghouse.plans.publish import publish

PEOPLE_TABLES = ["members", "registrations", "member_imports", "signup_requests", "applications"]


def household_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an email or phone, directly or through bookings and other
    accounts, so that each household is written to once."""
    return PE.household_groups(table(spark, root, "members", "user_id", "email", "phone"),
                               table(spark, root, "registrations", "email", "phone"))


def pseudonymised_copy(spark: SparkSession, root: str, secret: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Write copies of the people's tables that can be shared for tests and analysis,
    and return the tokens of all their rows.

    The same ``secret`` gives the same tokens in every run.  Without one, a random secret
    is used and forgotten, so tokens of two runs can't be compared."""
    copies = PE.pseudonymise({name: table(spark, root, name) for name in PEOPLE_TABLES},
                             secrets.token_hex(32) if secret is None else secret)
    written = publish(spark, "shared-people", copies, out)
    return reduce(DataFrame.union, [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), *PE.CONTACTS)
        for name, df in written.items()])
