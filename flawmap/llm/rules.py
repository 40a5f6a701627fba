"""Filtering documents by plain rules, in the order that costs least.

A document is kept if it passes every rule, so a rule need only see the documents that passed those before it. A trial
on a sample times each count and notes which rules reject which documents. The cascade then always takes the rule that
rejects most of the remaining sample per second of work that has not been done yet (Babu et al., "Adaptive Ordering of
Pipelined Stream Filters", 2004). The order decides the cost and which rule is blamed, never what is kept.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from time import thread_time
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from flawmap.distributed.shipping import distribute_package
from flawmap.llm import measures
from flawmap.llm.measures import Measure
from flawmap.llm.tasks import ColumnBatch, map_slices, split_by_bytes
from flawmap.llm.words import split_words

_Counts = TypeVar("_Counts", np.ndarray, Column)


@dataclass(frozen=True)
class Rule:
    """A text passes if `count` lies between `least` and `most`. With a `whole`, the two are percentages of that."""

    name: str
    count: Measure
    whole: Measure | None = None
    least: float = 0
    most: float | None = None

    @property
    def needs(self) -> list[Measure]:
        """The counts that the rule reads."""
        return [self.count, self.whole] if self.whole else [self.count]

    def rejects(self, count: _Counts, whole: _Counts | int = 100) -> _Counts:
        """Which texts fail, given the counts that it `needs`, as arrays or as columns."""
        too_few = 100 * count < self.least * whole
        return (
            too_few
            if self.most is None
            else too_few | (100 * count > self.most * whole)
        )


TOO_SHORT = Rule("too_short", measures.n_words, least=50)
REPETITIVE = Rule("repetitive", measures.n_repeat_words, measures.n_words, most=50)

# They suit any language that is written with spaces. Most follow Rae et al., "Scaling Language Models", 2021.
PROSE_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("word_length", measures.word_chars, measures.n_words, least=300, most=1000),
    Rule("symbols", measures.n_symbols, measures.n_words, most=10),
    Rule("capitals", measures.n_capitals, measures.word_chars, most=40),
    Rule("letterless_words", measures.n_letterless_words, measures.n_words, most=20),
    Rule("repeated_lines", measures.n_dup_lines, measures.n_lines, most=30),
    Rule("bullet_lines", measures.n_bullet_lines, measures.n_lines, most=90),
    Rule("ellipsis_lines", measures.n_ellipsis_lines, measures.n_lines, most=30),
)


@dataclass(frozen=True)
class Trial:
    """What a sample showed: the `seconds` that each count took, and how many texts each set of rules `rejected`."""

    seconds: Mapping[Measure, float]
    rejected: Mapping[frozenset[Rule], int]

    @classmethod
    def run(
        cls, docs: DataFrame, rules: Sequence[Rule], sample_documents: int
    ) -> "Trial":
        """Apply every rule to every text of a random sample of about so many documents, on the executors."""
        needed = list(
            dict.fromkeys(measure for rule in rules for measure in rule.needs)
        )

        def try_rules(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            words = split_words(batch["text"])
            counts = {}
            seconds = []
            for measure in needed:
                # A fresh copy has no hashes yet, so each count pays for those that it uses.
                started, counts[measure] = thread_time(), measure(replace(words))
                seconds.append(thread_time() - started)
            yield {"measure": np.arange(len(needed)), "amount": seconds}
            verdicts = Counter(
                zip(
                    *(
                        rule.rejects(*map(counts.get, rule.needs)).tolist()
                        for rule in rules
                    )
                )
            )
            yield {"verdicts": list(verdicts), "amount": list(verdicts.values())}

        sample = docs.select("text").sample(
            min(1.0, sample_documents / max(docs.count(), 1)), seed=0
        )
        findings = map_slices(
            sample, try_rules, "measure int, verdicts array<boolean>, amount double"
        )
        seconds, rejected = dict.fromkeys(needed, 0.0), {}
        for measure, verdicts, amount in (
            findings.groupBy("measure", "verdicts").sum("amount").collect()
        ):
            if verdicts is None:
                seconds[needed[measure]] = amount
            else:
                rejected[
                    frozenset(rule for rule, rejects in zip(rules, verdicts) if rejects)
                ] = int(amount)
        return cls(seconds, rejected)

    def order(
        self, rules: Sequence[Rule], counted: Sequence[Measure] = ()
    ) -> list[Rule]:
        """The rules by rejections per cost, given that the measures in `counted` are taken of all texts anyway."""
        waiting, known, surviving, ordered = (
            list(rules),
            set(counted),
            dict(self.rejected),
            [],
        )

        def cost_per_rejection(rule: Rule) -> float:
            # A rule that rejects nothing in the sample may yet do so elsewhere; of those, the cheap ones go first.
            rejections = 0.5 + sum(
                count for failed, count in surviving.items() if rule in failed
            )
            return (
                sum(
                    self.seconds[measure]
                    for measure in rule.needs
                    if measure not in known
                )
                / rejections
            )

        while waiting:
            ordered.append(best := min(waiting, key=cost_per_rejection))
            waiting.remove(best)
            known.update(best.needs)
            surviving = {
                failed: count
                for failed, count in surviving.items()
                if best not in failed
            }
        return ordered


def run_cascade(
    texts: pa.Array, rules: Sequence[Rule], counted: Sequence[Measure] = ()
) -> tuple[np.ndarray, list[np.ndarray]]:
    """The place of the first rule that rejects each text, or -1; and the measures in `counted`, for all texts.

    Any other count is taken when the first rule needs it, and only of the texts that have come so far.
    """
    words, alive, failed = (
        split_words(texts),
        np.arange(len(texts)),
        np.full(len(texts), -1),
    )
    counts = {measure: measure(words) for measure in counted}
    for place, rule in enumerate(rules):
        if not len(alive):
            break
        for measure in rule.needs:
            if measure not in counts:
                words = (
                    words
                    if len(alive) == len(words.counts)
                    else split_words(texts.take(alive))
                )
                counts[measure] = np.zeros(len(texts))
                counts[measure][alive] = measure(words)
        rejected = rule.rejects(*(counts[measure][alive] for measure in rule.needs))
        failed[alive[rejected]], alive = place, alive[~rejected]
    return failed, [counts[measure] for measure in counted]


def check_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[Measure] = (),
    sample_documents: int = 4000,
) -> DataFrame:
    """Per row: `doc_id`, a column for each measure in `report`, `kept`, and the rule that it was `rejected_by`.

    The rules are ordered by a trial on about `sample_documents` documents and then applied to all, without a shuffle.
    Of several rules that a text fails, the first in that order is named, which may differ between runs.

    Null text is empty, has 0 in every count, and fails `TOO_SHORT`; long texts are read whole. A count exactly on a
    limit passes. Null ids pass through, repeated rows are each judged, other columns are ignored, and an empty table
    gives no rows.
    """
    ordered = Trial.run(docs, rules, sample_documents).order(rules, report)
    names = [measure.__name__ for measure in report]

    def check(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        failed, counts = run_cascade(batch["text"], ordered, report)
        blamed = pa.array([rule.name for rule in ordered], pa.string()).take(
            pa.array(failed, mask=failed < 0)
        )
        yield {
            "doc_id": batch["doc_id"],
            **dict(zip(names, counts)),
            "kept": failed < 0,
            "rejected_by": blamed,
        }

    schema = ", ".join(
        [
            *(f"`{name}` bigint" for name in ["doc_id", *names]),
            "kept boolean",
            "rejected_by string",
        ]
    )
    return map_slices(docs.select("doc_id", "text"), check, schema)


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_documents: int = 4000
) -> DataFrame:
    """The rows of `docs` that `check_rules` keeps, with all their columns. Only the text leaves the JVM."""
    ordered = Trial.run(docs, rules, sample_documents).order(rules)

    @arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        verdicts = [
            run_cascade(piece["text"], ordered)[0] < 0
            for piece in split_by_bytes(pa.record_batch({"text": texts}))
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *verdicts]))

    distribute_package(docs.sparkSession)
    return docs.where(passes("text"))
