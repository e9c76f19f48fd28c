"""Detect licence notices in documents and classify them by licence family."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.llm.batches import (
    group_offsets,
    flatten,
    map_text_batches,
    group_indices,
)
from motevault.llm.licence_model import LicenceModel
from motevault.llm.licence_templates import TEMPLATES
from motevault.llm.text import document_text, let
from motevault.operators.sampling import sample_by_hash

_NOTICE_SCHEMA = (
    "struct<family string, start long, end long, probability double, overlap double>"
)
_LINE_NOTICE_TYPE = pa.struct(
    {
        "family": pa.string(),
        "first": pa.int64(),
        "stop": pa.int64(),
        "probability": pa.float64(),
        "overlap": pa.float64(),
    }
)


class _LineNotice(NamedTuple):
    family: str
    first: int
    stop: int
    probability: float
    overlap: float


def fit_licence_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = 2000,
    max_paragraph_bytes: int = 4000,
) -> LicenceModel:
    """Train a model to distinguish each family's ``templates`` from the corpus's background text.

    The background is a hash-based sample of up to ``max_paragraphs`` lines, at most one per
    document and each no longer than ``max_paragraph_bytes``. These limits apply only to training.
    With no documents, the model is trained on the templates and a few built-in sentences.
    """
    text_hash = F.xxhash64(document_text())
    line = let(
        F.split(document_text(), "\n"),
        lambda lines: lines[F.pmod(text_hash, F.size(lines)).cast("int")],
    )
    lines_df = documents.select(F.explode(F.array(line)).alias("line"))
    eligible_df = lines_df.filter(
        F.octet_length("line").between(1, max_paragraph_bytes)
    )
    sample_df = sample_by_hash(
        eligible_df, F.xxhash64("line"), max_paragraphs, documents.count()
    )
    return LicenceModel(templates, sorted({row.line for row in sample_df.collect()}))


def scan_licences(
    documents: DataFrame, model: LicenceModel, separator: str = "\n"
) -> DataFrame:
    """Return each document's ``doc_id`` and its licence ``notices`` in order of appearance.

    The text is split into lines on ``separator``. Every line is classified, as is every window of
    adjacent lines that may contain a line-wrapped template. A notice has the ``start`` and ``end``
    offsets of its lines in code points, its predicted ``family``, that family's ``probability``,
    and its ``overlap`` with the template that confirmed it. Ties resolve to *unknown*, then to the
    family listed first. Notices of the same family that share a line are merged.

    Null or empty text has no notices, and long text is not truncated. Each input row produces one
    output row, even with a null or duplicate id. Empty input returns no rows. Other columns are
    ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> tuple:
        lines, line_counts = flatten(pc.split_pattern(batch["text"], separator))
        line_notices = _merged(
            _find_line_notices(lines, group_indices(line_counts), model)
        )
        family, first, stop, probability, overlap = pa.array(
            line_notices, _LINE_NOTICE_TYPE
        ).flatten()
        doc_indices = group_indices(line_counts)[first.to_numpy()]
        line_offsets = group_offsets(pc.utf8_length(lines).to_numpy() + len(separator))
        doc_offsets = line_offsets[group_offsets(line_counts)[doc_indices]]
        start = line_offsets[first.to_numpy()]
        end = line_offsets[stop.to_numpy()] - len(separator)
        notices = pa.StructArray.from_arrays(
            [family, start - doc_offsets, end - doc_offsets, probability, overlap],
            ["family", "start", "end", "probability", "overlap"],
        )
        notice_counts = np.bincount(doc_indices, minlength=len(batch))
        return batch["doc_id"], pa.ListArray.from_arrays(
            group_offsets(notice_counts), notices
        )

    input_df = documents.select(
        F.col("doc_id").cast("long"), document_text().alias("text")
    )
    return map_text_batches(
        input_df, scan_batch, f"doc_id long, notices array<{_NOTICE_SCHEMA}>"
    )


def _find_line_notices(
    lines: pa.Array, doc_indices: np.ndarray, model: LicenceModel
) -> list[_LineNotice]:
    """Return the confirmed notices in single lines and multi-line windows.

    When two families match the same words, the longer and closer match wins. For example, the line
    "Licensed under the GNU" is not a GPL notice if "Lesser General Public License" follows.
    """
    passages = list(model.passages(lines, doc_indices))
    windows = list(
        dict.fromkeys(passage.lines for passage in passages if len(passage.lines) > 1)
    )
    window_texts = [
        " ".join(lines[window.start : window.stop].to_pylist()) for window in windows
    ]
    notices_by_line = {
        index: _LineNotice(family, index, index + 1, *scores)
        for index, family, *scores in _classify_texts(lines, model)
    }
    notices_by_window = {
        range(index, index + 1): notice for index, notice in notices_by_line.items()
    }
    for index, family, probability, overlap in _classify_texts(
        pa.array(window_texts, pa.string()), model
    ):
        window = windows[index]
        # Keep the lines as separate notices if each matches at least as well on its own.
        if not all(
            line in notices_by_line and notices_by_line[line].overlap >= overlap
            for line in window
        ):
            notices_by_window[window] = _LineNotice(
                family, window.start, window.stop, probability, overlap
            )

    families = {window: notice.family for window, notice in notices_by_window.items()}
    confirmed = [
        passage for passage in passages if families.get(passage.lines) == passage.family
    ]
    selected_windows = {window for window in notices_by_window if len(window) == 1} - {
        passage.lines for passage in confirmed
    }
    family_by_word = {}
    for passage in sorted(
        confirmed, key=lambda p: (len(p.words) - 2 * p.pairs, len(p.lines))
    ):
        if all(
            family_by_word.get(word, passage.family) == passage.family
            for word in passage.words
        ):
            family_by_word.update(dict.fromkeys(passage.words, passage.family))
            selected_windows.add(passage.lines)
    return [notices_by_window[window] for window in selected_windows]


def _classify_texts(texts: pa.Array, model: LicenceModel) -> Iterator[tuple]:
    return zip(*(column.tolist() for column in model.notices(texts)), strict=True)


def _merged(notices: list[_LineNotice]) -> list[_LineNotice]:
    """Merge notices of the same family that share a line, keeping the best match's scores."""
    merged = []
    for notice in sorted(notices):
        if (
            merged
            and merged[-1].family == notice.family
            and notice.first < merged[-1].stop
        ):
            previous = merged.pop()
            best = max(previous, notice, key=lambda n: (n.overlap, n.probability))
            notice = best._replace(
                first=previous.first, stop=max(previous.stop, notice.stop)
            )
        merged.append(notice)
    return sorted(merged, key=lambda n: (n.first, n.stop))
