"""Rolling word-gram hashes as rows, for joins on shared wording."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.tokens import ALPHANUMERIC, Words, chunks
from stockyard.session import ship_package


def word_grams(docs: DataFrame, k: int, key: str = "doc_id", all_words: bool = False) -> DataFrame:
    """One row (``row``, key, ``at``, ``gram``) for each run of ``k`` words of each text.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased; ``at`` counts them from 0.  ``row`` tells apart rows that share
    a key.  With ``all_words``, every word has a row, with a null gram where
    fewer than ``k`` words are left, and a text without words one row with
    ``at`` -1.
    """
    ship_package(docs.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part.column("text"), ALPHANUMERIC)
                gram, word = words.grams(k)
                missing = None
                if all_words:
                    full, word, gram = (word, np.arange(len(words.code)),
                                        np.zeros(len(words.code), np.uint64))
                    gram[full] = words.grams(k)[0]
                    missing = np.ones(len(word), bool)
                    missing[full] = False
                row = words.row[word]
                at = (word - words.first[row]).astype(np.int32)
                if all_words:
                    bare = np.flatnonzero(np.diff(words.first) == 0)
                    row = np.concatenate([row, bare])
                    at = np.concatenate([at, np.full(len(bare), -1, np.int32)])
                    gram = np.concatenate([gram, np.zeros(len(bare), np.uint64)])
                    missing = np.concatenate([missing, np.ones(len(bare), bool)])
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(take), part.column(key).take(take), pa.array(at),
                     pa.array(gram.view(np.int64), mask=missing)], ["row", key, "at", "gram"])

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long"), "text")
            .mapInArrow(emit, f"row long, {key} long, at int, gram long"))
