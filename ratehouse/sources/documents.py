"""Read the publisher's archived XML documents and extract quote fields from their raw bytes.

This is the only place where XML is parsed. Parsing runs in Arrow batches on the executors because Spark's `from_xml`
requires decoded text, while each document declares its own encoding, and because `from_xml` accepts malformed XML.
Defaults, conversion and validation are Spark expressions in `plans.ingest`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from ratehouse.operators.execution import repartition_for_parallelism

# The XML tag of a quote, and the mapping from its child tags to output columns.
QUOTE_TAG = "Valute"
FIELD_COLUMNS = {
    "NumCode": "num_code",
    "CharCode": "char_code",
    "Nominal": "nominal_text",
    "Name": "name",
    "Value": "value_text",
}

_FILE_NAME_PATTERN = r"/(\d{4}-\d\d-\d\d)_(\d+)\.xml$"

# XML takes many times its raw size as Python objects, so only about this many bytes are held in parsed form at once.
_CHUNK_BYTES = 64 << 10
# Flush parsed quotes to Spark once their source documents reach this total size.
_OUTPUT_BATCH_BYTES = 1 << 20

_QUOTE_TYPE = pa.struct([(column, pa.string()) for column in FIELD_COLUMNS.values()])
_QUOTE_LIST_TYPE = pa.list_(_QUOTE_TYPE)

# LookupError and ValueError are raised for an unknown or unsupported encoding.
_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


def is_successful_response(http_status: Column) -> Column:
    """Return whether the HTTP status is below 400. A null status means no response was received and is a failure."""
    return http_status.isNotNull() & (http_status < 400)


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files named `<yyyy-MM-dd>_<fetch id>.xml`, one per successful response, as a table of documents."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xml", recursiveFileLookup=True)
        .load(path)
    )

    def extract_from_file_name(group: int, data_type: str) -> Column:
        error_message = concat(lit("not named <yyyy-MM-dd>_<fetch id>.xml: "), "path")
        return coalesce(
            regexp_extract("path", _FILE_NAME_PATTERN, group).try_cast(data_type),
            raise_error(error_message),
        )

    return files.select(
        extract_from_file_name(2, "bigint").alias("fetch_id"),
        extract_from_file_name(1, "date").alias("rate_date"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        "content",
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace each document's `content` with `quotes`, an array of structs of raw string fields in document order.

    A field is null if absent and '' if empty. `quotes` is null for a failed response and for malformed content.
    """
    metadata = documents.drop("content")
    content = when(is_successful_response(col("http_status")), col("content"))
    # One row group of documents can span several splits, so a scan with one split per core may still leave cores idle.
    responses = repartition_for_parallelism(
        documents.select(*metadata.columns, content.alias("content")), splits_per_core=2
    )
    fields_ddl = ", ".join(f"{column} string" for column in FIELD_COLUMNS.values())
    return responses.mapInArrow(
        _parse_batches, f"{metadata.schema.toDDL()}, quotes array<struct<{fields_ddl}>>"
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        offset = 0
        for quotes in _iter_quote_arrays(batch["content"]):
            yield metadata.slice(offset, len(quotes)).append_column("quotes", quotes)
            offset += len(quotes)


def _iter_quote_arrays(contents: pa.Array) -> Iterator[pa.Array]:
    """Yield parsed quotes in input order, as one array per batch of small documents or per large document."""
    buffered, buffered_bytes = [], 0
    for scalar in contents:
        content = scalar.as_buffer() if scalar.is_valid else b""
        is_large = len(content) > _CHUNK_BYTES
        if buffered and (is_large or buffered_bytes >= _OUTPUT_BATCH_BYTES):
            yield pa.array(buffered, _QUOTE_LIST_TYPE)
            buffered, buffered_bytes = [], 0
        if is_large:
            yield _parse_large_document(content)
        else:
            buffered.append(_parse_small_document(content))
            buffered_bytes += len(content)
    if buffered:
        yield pa.array(buffered, _QUOTE_LIST_TYPE)


def _parse_small_document(
    content: pa.Buffer | bytes,
) -> list[tuple[str | None, ...]] | None:
    try:
        return _extract_quote_fields(ElementTree.fromstring(content))
    except _PARSE_ERRORS:
        return None


def _parse_large_document(content: pa.Buffer) -> pa.Array:
    """Parse a document incrementally into an array holding one quote list, which is null if any chunk is malformed."""
    try:
        quotes = pa.concat_arrays(
            [
                pa.array(_extract_quote_fields(children), _QUOTE_TYPE)
                for children in _iter_root_children(content)
            ]
        )
    except _PARSE_ERRORS:
        return pa.nulls(1, _QUOTE_LIST_TYPE)
    return pa.ListArray.from_arrays([0, len(quotes)], quotes, _QUOTE_LIST_TYPE)


def _iter_root_children(content: pa.Buffer) -> Iterator[list[ElementTree.Element]]:
    """Yield batches of the root's fully parsed children, removing them from the tree to limit memory use."""
    parser = ElementTree.XMLPullParser(["start"])
    root = None
    for offset in [*range(0, len(content), _CHUNK_BYTES), None]:
        if offset is None:
            parser.close()
        else:
            parser.feed(content[offset : offset + _CHUNK_BYTES])
        for _, element in parser.read_events():
            if root is None:
                root = element
        if root is not None:
            # The last child may not be fully parsed yet.
            yield root[:-1]
            del root[:-1]
    yield root[:]


def _extract_quote_fields(
    children: Iterable[ElementTree.Element],
) -> list[tuple[str | None, ...]]:
    return [
        tuple(map(quote.findtext, FIELD_COLUMNS))
        for quote in children
        if quote.tag == QUOTE_TAG
    ]
