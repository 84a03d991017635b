"""Column expressions for names and gender."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import first_matching_label


def full_name() -> Column:
    """Build a person's natural key: the raw given names and surnames, joined by a space."""
    return F.concat_ws(" ", "nombres", "apellidos").alias("name")


def gender_code(text: Column) -> Column:
    """Map `M` or `Masc...` to `M`, `F` or `Fem...` to `F`, and other values or null to `N`."""
    upper = F.upper(text)
    is_male = upper.startswith("MASC") | (text == "M")
    is_female = upper.startswith("FEM") | (text == "F")
    return first_matching_label([("M", is_male), ("F", is_female)], "N")
