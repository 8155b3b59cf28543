"""Masks that hide who customers are but keep every match and count between tables.

A mask depends on the column, the value and a secret alone.  Only keys derived from the secret
enter Spark's plans, so it shows up neither in tables nor in logs; the derived keys do appear in
plans, which should not leave the shop with the masked tables.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKED = ("customerNumber", "customerName", "contactFirstName", "contactLastName", "phone", "addressLine1")


def _key(secret: str, *purpose: str) -> str:
    return hmac.new(secret.encode(), "\0".join(purpose).encode(), hashlib.sha256).hexdigest()


def text_mask(value: Column, secret: str, column: str) -> Column:
    """A keyed hash of a text as 64 hexadecimal digits; hashing twice keeps anyone from extending a known one."""
    inner = F.sha2(F.concat(F.lit(_key(secret, column, "inner")), value), 256)
    return F.sha2(F.concat(F.lit(_key(secret, column, "outer")), inner), 256)


def number_mask(value: Column, secret: str, column: str, rounds: int = 6) -> Column:
    """Another 64-bit number, a different one for every number.

    A Feistel network: each round changes one half of the bits by a keyed hash of the other, which can be undone.
    """
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    for i in range(rounds):
        digest = F.sha2(F.concat(F.lit(_key(secret, column, str(i))), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def masked(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with every column of ``MASKED`` that it has masked; NULL stays NULL, and all rows stay."""
    masks = {
        f.name: (number_mask if f.name == "customerNumber" else text_mask)(F.col(f.name), secret, f.name).alias(f.name)
        for f in table.schema if f.name in MASKED
    }
    return table.select(*[masks.get(c, F.col(c)) for c in table.columns])
