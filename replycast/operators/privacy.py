"""Pseudonymize contact data for long-term retention."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import PERSONAL_COLUMNS
from replycast.functions.text import has_content
from replycast.sources.tables import create_local_dataframe

# The icebreaker message is also dropped because it addresses people by name.
REMOVED_COLUMNS = (*PERSONAL_COLUMNS, "icebreaker")

# SHA-256 block size and the HMAC ipad and opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymize(contacts: DataFrame, secret: str) -> DataFrame:
    """Replace the profile URL and name with HMAC tokens, and drop all other PII columns.

    Tokens are deterministic for a given secret, so a person's records can still be linked.
    """
    spark = contacts.sparkSession
    name = F.to_json(F.array("firstname", "lastname"))
    tokens = {
        "profile_token": F.when(
            has_content("profileurl"), hmac_sha256(spark, secret, F.col("profileurl"))
        ),
        "name_token": F.when(
            F.coalesce("firstname", "lastname").isNotNull(),
            hmac_sha256(spark, secret, name),
        ),
    }
    return contacts.withColumns(tokens).drop(*REMOVED_COLUMNS)


def hmac_sha256(spark: SparkSession, secret: str, text: Column) -> Column:
    """Return the hex HMAC-SHA256 of ``text``. The key is passed as data to keep it out of query plans and event logs."""
    if not secret:
        raise ValueError(
            "Pseudonyms need a secret: without one, anybody could recompute them."
        )
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def digest(pad: int, message: Column) -> Column:
        padded_key = create_local_dataframe(
            spark, [[bytes(byte ^ pad for byte in key)]], "key binary"
        ).scalar()
        return F.sha2(F.concat(padded_key, message), 256)

    return digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, text.cast("binary"))))
