"""Age banding and normalization of sex values."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, rtrim, upper, when

from sanimart.functions.text import first_matching_label


class AgeBand(NamedTuple):
    id: int
    youngest: int
    oldest: int
    life_stage: str

    @property
    def label(self) -> str:
        return f"{self.youngest}-{self.oldest}"

    def holds(self, age: Column) -> Column:
        return age.between(self.youngest, self.oldest)


AGE_BANDS = (
    AgeBand(1, 0, 4, "Criança"),
    AgeBand(2, 5, 12, "Criança"),
    AgeBand(3, 13, 17, "Adolescente"),
    AgeBand(4, 18, 39, "Adulto"),
    AgeBand(5, 40, 59, "Adulto"),
    AgeBand(6, 60, 130, "Idoso"),
)


def is_plausible_age(age: Column) -> Column:
    """Check that the age is in range, rejecting unknown-age sentinels such as -1 and 999."""
    return age.between(AGE_BANDS[0].youngest, AGE_BANDS[-1].oldest)


def age_band_id(age: Column) -> Column:
    return coalesce(*(when(band.holds(age), band.id) for band in AGE_BANDS)).cast(
        "bigint"
    )


def age_band_label(age: Column) -> Column:
    return first_matching_label({band.label: band.holds(age) for band in AGE_BANDS})


def normalize_sex(sex: Column | str) -> Column:
    """Uppercase a stored sex value and trim trailing spaces."""
    return upper(rtrim(sex))
