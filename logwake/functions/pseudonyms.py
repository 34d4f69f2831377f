"""Keyed hashing for pseudonymisation."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Block size and pad bytes for HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, secret: str, text: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of the text.

    The key is passed to tasks as data through scalar subqueries. A literal would appear in the
    query plan and leak into Spark's event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def pad_key(pad_byte: int) -> Column:
        block = bytes(byte ^ pad_byte for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return spark.sql(
            "SELECT * FROM VALUES (:block)", args={"block": block}
        ).scalar()

    inner_hash = F.unhex(
        F.sha2(F.concat(pad_key(_INNER_PAD), text.cast("binary")), 256)
    )
    return F.sha2(F.concat(pad_key(_OUTER_PAD), inner_hash), 256)
