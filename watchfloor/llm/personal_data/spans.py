"""Find and redact spans of personal data (PII) in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.corpus import (
    nest_input_columns,
    document_key,
    unnest_input_columns,
    text_or_empty,
)
from watchfloor.llm.expressions import let
from watchfloor.llm.personal_data.bootstrap import (
    BootstrapSettings,
    discover_identifiers,
)
from watchfloor.llm.personal_data.recognizers import (
    find_all_mentions,
    find_rule_based_mentions,
    with_sorted_spans,
)
from watchfloor.operators.joins import prepare_lookup, skew_join
from watchfloor.sources.scratch import materialize

_SPAN_FIELDS = ("start", "end", "kind")


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a `spans` column (start, end, kind) locating the PII in each row's full `text`.

    Offsets are in code points, end exclusive. The kinds `email`, `ip`, `card` and `phone` are
    detected by rules, and seed a search for context phrases that indicate PII in this corpus.
    Other values next to those phrases get the kind `identifier`, and are then also matched
    elsewhere unless they are common. Spans are ordered by kind as listed here, then by start.

    Null and empty texts have no spans. Duplicate rows and rows with a shared or null `doc_id` each
    get the spans of their own text. Other columns pass through; an existing `spans` column is
    overwritten. Empty input returns an empty result. Texts are shuffled only if the discovered
    spans are too large to broadcast.
    """
    return unnest_input_columns(_with_spans(documents, settings), "spans")


def redact_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace the spans that `find_personal_data` detects in `text` with placeholders.

    All rows and columns are preserved. If present, `n_chars` is recomputed for redacted texts.
    """
    annotated = _with_spans(documents, settings)
    redacted = annotated.withColumn(
        "text", redact_spans(F.col("row.text"), F.col("spans"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return unnest_input_columns(redacted.withColumn("row", row))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as "[EMAIL]"; null stays null.

    Overlapping spans are removed in full. A span fully covered by earlier ones gets no placeholder.
    """

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def join_segments(sorted_spans: Column, max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                segment = F.concat(slice_text(max_ends[i], span["start"]), placeholder)
                return F.when(span["end"] > max_ends[i], segment)

            suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
            return F.concat(
                F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
            )

        return with_sorted_spans(spans, join_segments)

    # Slice a character array, because `substring` rescans the text from the start on every call.
    return F.when(F.size(spans) > 0, let(F.split(text, ""), redact)).otherwise(text)


def _with_spans(documents: DataFrame, settings: BootstrapSettings) -> DataFrame:
    nested = nest_input_columns(documents, key=document_key())
    text = text_or_empty("row.text")
    mentions = materialize(nested.select("key", F.inline(find_all_mentions(text))))
    discovered_spans = (
        discover_identifiers(mentions, nested.select(text.alias("text")), settings)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct(*_SPAN_FIELDS))).alias("discovered"))
    )
    rule_based_spans = F.transform(
        find_rule_based_mentions(text),
        lambda mention: F.struct(*(mention[name].alias(name) for name in _SPAN_FIELDS)),
    )
    joined = skew_join(nested, prepare_lookup(discovered_spans), ["key"], "left")
    return joined.withColumn(
        "spans", F.concat(rule_based_spans, F.coalesce("discovered", F.array()))
    )
