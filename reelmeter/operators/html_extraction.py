"""Extraction of links and fields from the site's grid pages and title detail pages.

Pages are streamed to Python in Arrow batches and parsed once each. No shuffle is required, and
the HTML is not sent back to the JVM.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelmeter.functions import markup


def extract_grid_links(grid_pages: DataFrame) -> DataFrame:
    """Return one row per linked grid item, with its page metadata, `pos` and absolute `url`.

    `pos` is the zero-based index among all items on the page, including those without a link.
    """
    metadata = grid_pages.drop("html", "url")
    metadata_columns = metadata.columns

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, positions, urls = [], [], []
            for row_index, page in enumerate(
                zip(batch["html"].to_pylist(), batch["url"].to_pylist())
            ):
                for position, url in markup.parse_grid_links(*page):
                    row_indices.append(row_index)
                    positions.append(position)
                    urls.append(url)
            yield (
                batch.select(metadata_columns)
                .take(pa.array(row_indices, pa.int32()))
                .append_column("pos", pa.array(positions, pa.int32()))
                .append_column("url", pa.array(urls, batch["url"].type))
            )

    return grid_pages.mapInArrow(
        parse_batches, f"{metadata.schema.toDDL()}, pos int, url string"
    )


def extract_detail_fields(detail_pages: DataFrame) -> DataFrame:
    """Replace each detail page's `html` with six raw text fields. Missing fields are null."""
    metadata = detail_pages.drop("html")
    metadata_columns = metadata.columns

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages = [
                markup.parse_title_fields(html) for html in batch["html"].to_pylist()
            ]
            output_batch = batch.select(metadata_columns)
            for index, name in enumerate(markup.TITLE_FIELDS):
                values = pa.array(
                    [fields[index] for fields in parsed_pages], batch["html"].type
                )
                output_batch = output_batch.append_column(name, values)
            yield output_batch

    fields_ddl = ", ".join(f"{name} string" for name in markup.TITLE_FIELDS)
    return detail_pages.mapInArrow(
        parse_batches, f"{metadata.schema.toDDL()}, {fields_ddl}"
    )
