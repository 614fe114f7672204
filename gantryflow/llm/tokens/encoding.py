"""Encodes documents to token ids and decodes them back to text, per partition and without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from gantryflow.llm.corpus import doc_id, text_bytes
from gantryflow.llm.tasks import Batches, map_batches, map_texts
from gantryflow.llm.tokens.tokenizer import Tokenizer, read_definition, tokenizer_of

_ID_BATCH_SIZE = 2**14


def encode(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizers library without added tokens.

    ``with_decoded`` adds the ``decoded`` column of :func:`decode` in the same pass. Special tokens in the text map
    to their ids. Null and empty texts produce no ids, and long texts are never truncated. Every row is encoded, even
    with a null or duplicate ``doc_id``. Other columns are ignored. Empty input produces an empty result.
    """
    definition = _read_validated_definition(documents, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = tokenizer_of(definition)
        encoded = batch.select(["doc_id"]).append_column(
            "ids", tokenizer.encode(batch["text"])
        )
        return (
            encoded.append_column(
                "decoded", _decode_id_lists(tokenizer, encoded["ids"], False)
            )
            if with_decoded
            else encoded
        )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(documents.select(doc_id(), text_bytes()), encode_batch, schema)


def decode(
    encoded: DataFrame, tokenizer_path: str, force_text: bool = False
) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and the ``decoded`` text.

    If the tokenizer file has no decoder, the raw token strings are joined by spaces; ``force_text`` decodes them to
    text instead, with a space after each word. Null lists decode to an empty string, and null or unknown ids are
    skipped. Other columns are ignored.
    """
    definition = _read_validated_definition(encoded, tokenizer_path)
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, tokenizer_of(definition).size - 1)
    )

    def decode_batches(batches: Batches) -> Batches:
        tokenizer = tokenizer_of(definition)
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", _decode_id_lists(tokenizer, batch["ids"], force_text)
            )

    ids_df = encoded.select(doc_id(), coalesce(valid_ids, array()).alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id long, decoded string")


def _read_validated_definition(df: DataFrame, path: str) -> str:
    definition = read_definition(df.sparkSession, path)
    tokenizer_of(definition)
    return definition


def _decode_id_lists(
    tokenizer: Tokenizer, id_lists: pa.Array, force_text: bool
) -> pa.Array:
    def decode_ids(ids: pa.Array) -> str:
        decoder = tokenizer.decoder(force_text)
        parts = [
            decoder.feed(ids[start : start + _ID_BATCH_SIZE])
            for start in range(0, len(ids), _ID_BATCH_SIZE)
        ]
        return "".join([*parts, decoder.finish()])

    return pa.array([decode_ids(ids.values) for ids in id_lists], pa.string())
