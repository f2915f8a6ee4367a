"""Customer attributes derived per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-group letters: young below 23, adult 23 to 59, the rest retired.
YOUNG, ADULT, RETIRED = "S", "A", "R"


def age_group(age: Column, null_as: str = RETIRED) -> Column:
    """S below 23, A for 23-59, R otherwise; a NULL age gets ``null_as``."""
    return (F.when(age.isNull(), F.lit(null_as))
            .when(age < 23, F.lit(YOUNG))
            .when(age < 60, F.lit(ADULT))
            .otherwise(F.lit(RETIRED)))


def offer_flag(loyal: Column, status: Column, news_frequency: Column) -> Column:
    """1 for a loyal, ACTIVE club member who reads the news Regularly (exact spelling)."""
    ok = (loyal == 1) & (status == F.lit("ACTIVE")) & (news_frequency == F.lit("Regularly"))
    return F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int")
