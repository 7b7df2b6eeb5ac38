"""Parse raw feed strings into typed values. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in raw CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "NULL", "null", "None")

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts also accept values such as "1d", "0x1p3" and "2019-1", so validate the format first.
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def to_integer(text: Column) -> Column:
    """Parse a plain integer. Return null if it is malformed or overflows an int."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def to_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null if invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_int_or_zero(value: Column) -> Column:
    """Cast to int, defaulting to 0 if the value is null or cannot be cast."""
    return F.coalesce(value.try_cast("int"), F.lit(0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. The feeds use NaN for missing values, but Spark orders it above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null.

    Modulo infinity preserves finite numbers and maps the rest to NaN, so the value is evaluated only once.
    """
    return nan_to_null(value % float("inf"))


def token_to_null(text: Column) -> Column:
    """Replace ``NULL_TOKENS`` with null. An array lookup keeps the generated code small across dozens of columns."""
    return F.when(
        ~F.array_contains(F.split(F.lit(",".join(NULL_TOKENS)), ","), text), text
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    # Fast path: nearly all values start and end with visible ASCII, and checking is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def clean_airline_name(name: Column) -> Column:
    """Remove one trailing dot, then strip surrounding whitespace."""
    return strip(F.left(name, F.length(name) - name.endswith(".").cast("int")))


def region_to_state(iso_region: Column) -> Column:
    """Extract the state code from an ISO region such as ``US-TX``, or return null if there is none."""
    return F.get(F.split(iso_region, "-"), 1)
