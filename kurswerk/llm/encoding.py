"""BPE encoding and decoding of whole texts, reusing the ids of chunks that texts share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.llm.text_arrays import text_slices
from kurswerk.llm.token_ids import ChunkTable, read_tokenizer, table_of
from kurswerk.session import ship_package
from kurswerk.sources.tables import read_table


def encode(rows: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text they decode to.

    Both equal what the tokenizer gives for the whole text without special tokens;
    a null text is empty. The tokenizer must treat words on their own, as one that
    drops white space does. Older columns ``ids`` and ``decoded`` are replaced.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    others = [c for c in rows.columns if c not in (text, "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_of(ChunkTable, shared.value)
        tokenizer = table.words.tokenizer
        tokens = np.array([(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size())], object)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                ids, first = table.texts(part)
                spans = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
                if tokenizer.decoder is None:  # then decoding puts spaces between the tokens
                    decoded = [b" ".join(tokens[ids[a:b]].tolist()) for a, b in spans]
                else:
                    decoded = [tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False).encode() for a, b in spans]
                kept = [c.slice(part.first, part.last - part.first) for c in batch.columns[1:]]
                found = pa.array([ids[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([*kept, found, pa.array(decoded, pa.binary()).cast(pa.string())], [*others, "ids", "decoded"])

    schema = rows.select(*others, F.lit(b"").alias("ids"), F.lit("").alias("decoded")).schema
    return rows.select(text, *others).mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_tokenizer())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
