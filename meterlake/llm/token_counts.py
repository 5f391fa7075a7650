"""Count document tokens in a single scan, without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from meterlake.llm.columns import PassthroughColumns
from meterlake.llm.tasks import BATCH_BYTES, ship_library, slice_texts_by_bytes
from meterlake.llm.tokenizer import load_encoder


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the full length of each text in UTF-8 bytes and tokens.

    ``tokenizer`` is a ``tokenizers`` file or a SentencePiece ``.model``, given as a path or a name
    in ``$TOKENIZER_DIR``. BOS and EOS tokens are not added. A special token's string within a text
    counts as that token with ``tokenizers``, and as ordinary text with SentencePiece.

    An Arrow UDF encodes batches of about ``batch_bytes`` and returns only the lengths. Texts longer
    than a batch are split at boundaries that no token can span, so counts remain exact.

    Null and empty texts have zero bytes and tokens. Rows are counted independently, so duplicates
    are preserved and other columns have no effect. Empty input produces an empty result.
    """
    ship_library(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        load_encoder(tokenizer, batch_bytes)
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for chunk in slice_texts_by_bytes(texts, batch_bytes):
            counts[chunk] = encoder.value.lengths(texts[chunk])
        return pa.array(counts)

    size_columns = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "n_tokens": token_count("text"),
    }
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        passthrough.rows.withColumns(size_columns), *size_columns
    )
