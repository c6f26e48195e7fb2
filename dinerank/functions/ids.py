"""Integer keys for string ids.

Ratings key users, restaurants and reviews by the signed 32-bit Java
``String.hashCode`` of their id (h = 31*h + c over UTF-16 code units, with
wraparound). Spark's own ``hash`` and ``xxhash64`` give different values.

Two JVM-side forms are offered:

* ``"reflect"`` (default) lets the JVM compute the hash itself by calling
  ``java.util.Objects.hashCode`` through ``reflect``. It is about ten times
  faster than the SQL form, but Catalyst treats it as non-deterministic, so
  it must not appear directly inside an aggregate: compute the key in a
  projection first and aggregate the column (as every operator here does).
* ``"sql"`` is a deterministic higher-order expression over code points,
  splitting characters above U+FFFF into their two UTF-16 units; it may be
  used anywhere, including inside aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


HASH_METHOD = "reflect"

_MOD = 4294967296  # 2**32: hashes wrap modulo this, then map to the signed range


def _sql_java_hash(c: Column) -> Column:
    """Deterministic fold over code points; characters above U+FFFF count as
    their two UTF-16 surrogate units (0xD800 + high bits, 0xDC00 + low bits)."""

    def step(h: Column, i: Column) -> Column:
        cp = F.ascii(F.substr(c, i, F.lit(1))).cast("bigint")
        bmp = F.pmod(h * 31 + cp, F.lit(_MOD))
        high = F.lit(55232) + F.shiftright(cp, 10)
        low = F.lit(56320) + cp.bitwiseAND(F.lit(1023))
        astral = F.pmod(h * 961 + high * 31 + low, F.lit(_MOD))
        return F.when(cp < 65536, bmp).otherwise(astral)

    def signed(h: Column) -> Column:
        return F.when(h >= 2147483648, h - F.lit(_MOD)).otherwise(h)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(c)), F.lit(0).cast("bigint"), step, signed).cast("int")


def java_string_hash(c: Column | str, method: str | None = None) -> Column:
    """Signed 32-bit Java string hash of a string column; null stays null."""
    method = method or HASH_METHOD
    c = _col(c)
    if method == "sql":
        return F.when(c.isNotNull(), _sql_java_hash(c))
    hashed = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), c)
    return F.when(c.isNotNull(), hashed.cast("int"))


def signed_bucket(hash_col: Column | str, modulus: int | None = 10) -> Column:
    """Remainder of a hash keeping the dividend's sign (-9..9 for modulus 10).

    Spark's ``%`` truncates like Java's, unlike ``pmod``. ``modulus=None``
    keeps the raw hash.
    """
    h = _col(hash_col)
    if modulus is None:
        return h
    return (h % F.lit(int(modulus))).cast("int")


def duckdb_java_hash(expr: str) -> str:
    """DuckDB SQL text for the Java string hash of ``expr``, for reference queries.

    It walks code points, so it agrees with the JVM for text without
    characters above U+FFFF (ids are ASCII).
    """
    return (
        "((list_reduce(list_prepend(0::BIGINT, list_transform(range(1, length({s}) + 1), "
        "lambda i: unicode({s}[i])::BIGINT)), lambda h, c: (h * 31 + c) % 4294967296) "
        "+ 2147483648) % 4294967296 - 2147483648)::INT"
    ).format(s=expr)
