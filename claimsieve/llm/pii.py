"""Finding and redacting personal data by weak supervision, with built-in functions only.

Loose patterns propose candidate spans, and labelers vote on each. One pass over the whole corpus counts
the distinct combinations of votes and traits, of which there is a fixed number. From these counts,
expectation-maximisation estimates how reliable each labeler is for each kind, and a logistic span
classifier is trained on the resulting probabilities. Applying it is a column expression, with no shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    concat,
    exists,
    format_string,
    from_json,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    right,
    rtrim,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from claimsieve.llm.pii_labelers import KINDS, LABELERS, PiiKind
from claimsieve.llm.staging import or_empty
from claimsieve.llm.text_spans import matches, replace_spans, with_max_previous_end
from claimsieve.llm.weak_supervision import LabelModel, fit_classifier

KIND_NAMES = tuple(kind.name for kind in KINDS)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.certain)

_TRAITS, _TRAIT_VALUES = 3, 6


@dataclass(frozen=True)
class PiiModel:
    """For each kind, the reliabilities of its labelers and the span classifier's tables of log odds."""

    label_models: dict[str, LabelModel]
    weights: dict[str, list[list[float]]]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Learn from the candidates in every ``text``. Kinds without any keep their prior reliabilities."""
        candidates = docs.select(inline(_candidates(or_empty("text"))))
        cases = candidates.groupBy("kind", "votes", "traits").count().collect()
        label_models, weights = {}, {}
        for name in KIND_NAMES:
            own = sorted(case for case in cases if case.kind == name)
            votes = np.array([case.votes for case in own], int).reshape(
                -1, len(LABELERS)
            )
            traits = np.array([case.traits for case in own], int).reshape(-1, _TRAITS)
            counts = np.array([case["count"] for case in own], float)
            label_models[name] = LabelModel.fit(votes, counts)
            weights[name] = fit_classifier(
                label_models[name], votes, traits, _TRAIT_VALUES, counts
            )
        return cls(label_models, weights)

    def spans(self, text: Column | str) -> Column:
        """The personal data in a whole text as ``kind``, ``start``, ``end``, ``base`` and ``reach``, by start.

        Base spans are the valid e-mail addresses, IP addresses, card numbers and international phone
        numbers. They always stay, even where kinds overlap. Any other candidate is added if the
        classifier finds it more likely personal than not, unless other spans cover it already. Null and
        empty texts have no spans.
        """
        tables = from_json(
            lit(json.dumps(self.weights)), "map<string, array<array<double>>>"
        )

        def log_odds(span: Column) -> Column:
            voted = exists(span["votes"], lambda vote: vote != 0).cast("int")
            codes = concat(
                transform(span["votes"], lambda vote: vote + 1),
                array(voted),
                span["traits"],
            )
            entries = zip_with(
                tables[span["kind"]], codes, lambda table, code: table[code]
            )
            return aggregate(entries, lit(0.0), lambda a, b: a + b)

        accepted = F.filter(
            _candidates(or_empty(text)),
            lambda span: span["base"] | (log_odds(span) > 0),
        )
        ordered = with_max_previous_end(
            transform(accepted, lambda span: span.dropFields("votes", "traits"))
        )
        return F.filter(
            ordered, lambda span: span["base"] | (span["end"] > span["reach"])
        )

    def redact(self, text: Column | str) -> Column:
        """The text with a tag such as ``[EMAIL]`` in place of each span. Null stays null."""
        text = col(text) if isinstance(text, str) else text
        return replace_spans(
            text,
            self.spans(text),
            lambda span: format_string("[%s]", upper(span["kind"])),
        )


def redact_documents(docs: DataFrame) -> DataFrame:
    """Every row with its ``text`` redacted by a model of these very rows; all other columns stay as they are."""
    return docs.withColumn("text", PiiModel.fit(docs).redact("text"))


def _candidates(text: Column) -> Column:
    def of_kind(kind: PiiKind) -> Column:
        def describe(match: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (kind.certain(match["value"]) if kind.certain else lit(False)).alias(
                    "base"
                ),
                array(*(labeler(match) for labeler in kind.labelers)).alias("votes"),
                _extract_match_features(match).alias("traits"),
            )

        return when(
            kind.hint(text), transform(matches(text, kind.pattern), describe)
        ).otherwise(array())

    return concat(*map(of_kind, KINDS))


def _extract_match_features(match: Column) -> Column:
    """What the classifier sees beyond the votes: length, share of digits, and the mark that leads in."""
    length = F.length(match["value"])
    digits = regexp_count(match["value"], lit("[0-9]"))
    lead = array_position(
        lit(["=", ":", '"', "(", "."]), right(rtrim(match["before"]), lit(1))
    )
    traits = (log2(length), digits * (_TRAIT_VALUES - 1) / length, lead)
    return array(
        *(least(trait.cast("int"), lit(_TRAIT_VALUES - 1)) for trait in traits)
    )
