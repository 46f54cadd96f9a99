"""Plain text extraction from a DataFrame of HTML pages."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.blocks import to_bytes_list, iter_text_blocks
from starforge.llm.corpus import text_or_empty
from starforge.llm.html.layout import render
from starforge.llm.html.tree import parse_visible_tree

# Truncate long numeric character references: `int` rejects thousands of digits, and eight digits
# already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def html_to_text(html: str) -> str:
    """Return the visible text of an HTML page in reading order.

    Block elements start a new line, and blank lines separate paragraphs, headings, lists and
    tables. List items get a bullet or number, table cells are aligned in columns, and preformatted
    text keeps its whitespace. Scripts, styles, comments, the head, closed dialogs and details, and
    content hidden by an attribute or inline style are omitted. Stylesheets are not applied.
    """
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    return render(parse_visible_tree(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with a `text` column using `html_to_text`, without a shuffle.

    All rows, including duplicates, and all other columns are preserved, except that an existing
    `text` column is overwritten. Null or empty HTML produces empty text. Malformed markup is
    repaired on a best-effort basis without raising, and pages are never truncated, regardless of
    length or nesting depth. Empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = [
                html_to_text(raw.decode(errors="replace"))
                for raw in to_bytes_list(block["text"])
            ]
            yield block.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_pages = (
        pages.drop("text").withColumn("text", text_or_empty("html")).drop("html")
    )
    return html_pages.mapInArrow(extract_batches, html_pages.schema.toNullable())
