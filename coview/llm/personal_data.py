"""Personal data in texts: exact patterns, and boosted trees over wider candidates.

Four kinds are found: e-mail addresses, IPv4 addresses, card numbers (14 to 19
digits with a valid check digit) and international phone numbers. Matches of
the exact patterns always count. Besides these, generous generators propose
further, possibly overlapping spans, such as obfuscated addresses, phone numbers
without a country code, or numbers run together with their neighbors. Gradient
boosted trees score the candidates by format and context. The trees learn from
all documents. Their positive examples are the candidates that
the exact patterns confirm, and copies of these in the same context but written
as no exact pattern has them: with "[at]" and "[dot]", without "+", or with other
separators. Examples with equal features become one with their number as its
weight. The threshold of each kind is calibrated on a third of the documents that
the trees do not learn from.

Everything runs as column expressions on whole texts, without moving rows. The
patterns take time in proportion to the text, whatever it holds: separators
that join two parts are marked first, so that no exact pattern repeats a group,
and the generators only repeat groups that are never given back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coview.llm.common import saved
from coview.session import load_table

KINDS = ["email", "ip", "card", "phone"]
TREES = 10
DEPTH = 3
# Share of the positive examples that a kind's threshold lets pass at least, and its least value.
PASSING = 0.95
LEAST_SCORE = 0.5
# Weight of each way of writing a kind, against all its unconfirmed candidates together.
# Above one, since these may hold many real addresses and numbers written in that way.
FORM_WEIGHT = 2.0
# Characters of context before a candidate.
CONTEXT = 24

# Reserved marks inside the scanned copy of a text, where they replace nothing but themselves.
_EDGE, _JOINT, _OTHER = "\u0001", "\u0002", "\u0003"
_SPAN = "array<struct<start:int,end:int,piece:string>>"
_CANDIDATE = "array<struct<kind:int,start:int,end:int,piece:string,before:string,after:string>>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LABEL = "[A-Za-z0-9-]"
_LOCAL = f"[A-Za-z0-9._%+{_JOINT}-]"

EMAIL = f"(?:(?<!{_LOCAL})|\\G){_LOCAL}++@{_LABEL}++{_JOINT}[A-Za-z0-9{_JOINT}-]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = f"[0-9][0-9{_JOINT}]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Generators of further candidates by kind.
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[{] ?at ?[)\]}]) ?[A-Za-z0-9-]{1,63}+"
    r" ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[(\[{] ?dot ?[)\]}] ?)[A-Za-z0-9-]{1,63}+)*+",
    "ip": r"(?<![0-9])[0-9]{1,3} ?[.,] ?[0-9]{1,3} ?[.,] ?[0-9]{1,3} ?[.,] ?[0-9]{1,3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[ .-]?[0-9]{4}[ .-]?[0-9]{4}[ .-]?[0-9]{2,4}(?![0-9])",
    "phone": r"(?<![0-9])(?:(?:\+|00)?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
# Other ways to write a confirmed span, by kind: replacements that follow one another.
_AREA = (r"^\+[0-9]{1,3}[ .-]*(?=[(0-9])", "")
ALTERED = {
    "email": [
        [("@", " [at] "), (r"\.(?<=\[at\] .{1,255})", " [dot] ")],
        [("@", "(at)"), (r"\.(?<=\(at\).{1,255})", "(dot)")],
        [("@", " [at] ")],
    ],
    "ip": [[(r"\.", " . ")]],
    "card": [[("[^0-9]", ""), ("([0-9]{4})(?=[0-9])", "$1.")]],
    "phone": [
        [(r"^\+", "")],
        [(r"^\+", "00")],
        [_AREA],
        [_AREA, ("[()]", ""), ("[ .-]+", "-")],
        [_AREA, ("[()]", ""), ("[ .-]+", ".")],
        [_AREA, ("[()]", ""), ("[ .-]+", " ")],
    ],
}


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points."""
    pieces = F.split(F.regexp_replace(text, f"({pattern})", f"{_EDGE}$1{_EDGE}"), _EDGE, -1)
    empty = F.array().cast(_SPAN)

    def add(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.char_length(piece)
        found = F.array(F.struct(seen["at"].alias("start"), end.alias("end"), piece.alias("piece")))
        spans = F.when(seen["inside"], F.concat(seen["spans"], found)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("spans"))
    return F.aggregate(pieces, start, add, lambda seen: seen["spans"])


def _digits(piece: Column) -> Column:
    return F.regexp_replace(piece, "[^0-9]", "")


def _has_check_digit(piece: Column) -> Column:
    """Whether the digits, doubled at every second place from the right, sum to a multiple of ten."""
    digits = F.split(F.reverse(_digits(piece)), "")

    def value(digit: Column, place: Column) -> Column:
        number = digit.try_cast("int") * (1 + place % 2)
        return F.when(number > 9, number - 9).otherwise(number)

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _base(text: Column) -> dict[str, Column]:
    """Spans of the exact patterns in a text without reserved marks."""
    none = F.array().cast(_SPAN)
    dots = F.regexp_replace(text, rf"(?<={_LABEL})\.(?={_LABEL})", _JOINT)
    gaps = F.regexp_replace(text, r"(?<=[0-9])[\x20-](?=[0-9])", _JOINT)
    length = lambda span: F.char_length(_digits(span["piece"]))
    ips = F.filter(_matches(text, IP), lambda s: s["piece"].rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"))
    cards = F.filter(_matches(gaps, CARD), lambda s: length(s).between(14, 19))
    return {
        "email": F.when(F.contains(text, F.lit("@")), _matches(dots, EMAIL)).otherwise(none),
        "ip": F.when(F.col("_numbers"), ips).otherwise(none),
        "card": F.when(F.col("_numbers"), F.filter(cards, lambda s: _has_check_digit(s["piece"]))).otherwise(none),
        "phone": F.when(
            F.col("_numbers") & F.contains(text, F.lit("+")),
            F.filter(_matches(text, PHONE), lambda s: length(s).between(10, 15)),
        ).otherwise(none),
    }


def _features(candidate: Column) -> list[Column]:
    """Format and context of a candidate with ``kind``, ``piece``, ``before`` and ``after``."""
    piece, before, after = candidate["piece"], candidate["before"], candidate["after"]
    digits = _digits(piece)
    values = [
        candidate["kind"],
        F.char_length(piece),
        F.char_length(digits),
        F.char_length(F.regexp_extract(piece, "[0-9]+", 0)),
        F.char_length(F.regexp_replace(piece, r"[^.]", "")),
        F.char_length(F.regexp_replace(piece, r"[^ -]", "")),
        F.substring(digits, 1, 1).try_cast("int"),
        F.substring(piece, 1, 1).isin("+", "("),
        F.contains(piece, F.lit("@")),
        F.contains(piece, F.lit("(")),
        before.rlike(r"(?:^|\s)$"),
        before.rlike(r"(?i)\b(?:call|tel|phone|mobile|fax|mail|card|visa|contact|address|ip|host)\b"),
        before.rlike(r"[0-9][ .,-]*$"),
        after.rlike(r"[0-9A-Za-z]"),
    ]
    return [F.coalesce(v.cast("double"), F.lit(-1.0)) for v in values]


@dataclass
class CandidateTrees:
    """Boosted trees as nested conditions, and the least score per kind."""

    trees: list = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)

    @classmethod
    def read(cls, described: str) -> CandidateTrees:
        """The trees of a fitted model from its printed form, without thresholds."""
        lines = iter([line.strip() for line in described.splitlines() if re.match(r"\s+(If|Else|Predict)", line)])

        def node():
            line = next(lines)
            if line.startswith("Predict"):
                return float(line.split(":")[1])
            feature, limit = re.match(r"If \(feature (\d+) <= ([-\d.E]+)\)", line).groups()
            low = node()
            next(lines)
            return int(feature), float(limit), low, node()

        return cls([node() for _ in re.findall(r"^\s+Tree \d+", described, re.M)])

    def score(self, candidate: Column) -> Column:
        features = _features(candidate)

        def value(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, limit, low, high = tree
            return F.when(features[feature] <= limit, value(low)).otherwise(value(high))

        # The first tree counts in full, each further one by the learning rate.
        total = value(self.trees[0])
        for tree in self.trees[1:]:
            total = total + F.lit(GBTClassifier().getStepSize()) * value(tree)
        return 1 / (1 + F.exp(-2 * total))

    def passes(self, candidate: Column) -> Column:
        least = F.element_at(F.array(*map(F.lit, self.thresholds)), candidate["kind"] + 1)
        return self.score(candidate) >= least


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _described(kind: int, span: Column) -> Column:
    scanned = F.col("_scanned")
    first = F.greatest(F.lit(0), span["start"] - CONTEXT)
    return F.struct(
        F.lit(kind).alias("kind"),
        *[span[name].alias(name) for name in ("start", "end", "piece")],
        F.substring(scanned, first + 1, span["start"] - first).alias("before"),
        F.substring(scanned, span["end"] + 1, F.lit(1)).alias("after"),
    )


def _altered() -> Column:
    """The confirmed spans of a row of :func:`find_candidates`, written in all other ways that the generators find."""

    def written(changes: list[tuple[str, str]], span: Column) -> Column:
        piece = F.substring("_scanned", span["start"] + 1, span["end"] - span["start"])
        for pattern, new in changes:
            piece = F.regexp_replace(piece, pattern, new)
        return span.withField("piece", piece)

    def generated(kind: str, span: Column) -> Column:
        return span["piece"].rlike(f"^(?:{CANDIDATES[kind]})$")

    found = []
    for k, kind in enumerate(KINDS):
        spans = F.transform(F.col("_base")[kind], partial(_described, k))
        for changes in ALTERED[kind]:
            copies = F.transform(spans, partial(written, changes))
            found.append(F.filter(copies, partial(generated, kind)))
    return F.concat(*found)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base`` (a span array per kind) and ``_candidates`` of all kinds."""
    text = F.translate(F.coalesce("text", F.lit("")), _EDGE + _JOINT, _OTHER + _OTHER)
    rows = docs.withColumn("_scanned", text).withColumn("_numbers", F.col("_scanned").rlike("[0-9]"))
    scanned = F.col("_scanned")
    rows = rows.withColumn("_base", F.struct(*[spans.alias(kind) for kind, spans in _base(scanned).items()]))

    # What no number of the kind can be is no candidate, however it is written.
    possible = {
        "ip": lambda s: s["piece"].rlike(f"^{_OCTET}(?:[^0-9]+{_OCTET}){{3}}$"),
        "card": lambda s: _has_check_digit(s["piece"]),
    }
    found = []
    for k, (kind, pattern) in enumerate(CANDIDATES.items()):
        spans = _matches(scanned, pattern)
        spans = F.filter(spans, possible[kind]) if kind in possible else spans
        found.append(F.transform(spans, partial(_described, k)))
    none = F.array().cast(_CANDIDATE)
    likely = F.col("_numbers") | F.contains(scanned, F.lit("@")) | scanned.rlike(r"[(\[{] ?at ?[)\]}]")
    return rows.withColumn("_candidates", F.when(likely, F.concat(*found)).otherwise(none))


def learn(docs: DataFrame) -> CandidateTrees | None:
    """Fit the trees to the candidates of all documents; None if one class has no example."""
    rows = find_candidates(docs.select("doc_id", "text"))
    exact = F.array(*[F.col("_base")[kind] for kind in KINDS])

    def labelled(c: Column) -> Column:
        same = F.exists(exact[c["kind"]], lambda s: (s["start"] == c["start"]) & (s["end"] == c["end"]))
        return F.struct(c.alias("c"), same.alias("confirmed"))

    altered = F.transform(_altered(), lambda c: F.struct(c.alias("c"), F.lit(True).alias("confirmed")))
    # No exact pattern can confirm an address without "@", so such a candidate is no negative example.
    judged = F.filter("_candidates", lambda c: (c["kind"] != KINDS.index("email")) | F.contains(c["piece"], F.lit("@")))
    examples = F.concat(F.transform(judged, labelled), altered)
    rows = rows.select("doc_id", F.inline(examples))
    names = [f"f{k}" for k in range(len(_features(F.col("c"))))]
    examples = rows.select(
        F.col("c.kind").alias("kind"),
        (F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(3)) == 0).alias("calibration"),
        F.col("confirmed").cast("double").alias("label"),
        *[value.alias(name) for name, value in zip(names, _features(F.col("c")))],
    )
    # Texts are read and examples counted in parallel; only the different ones, which are few
    # however many documents there are, move to one task, in an order that never changes.
    counted = examples.groupBy(*examples.columns).agg(F.count(F.lit(1)).alias("n"))
    table = saved(counted.repartition(1).sortWithinPartitions(*examples.columns), "candidate-features")
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    training = assembled.where("not calibration")
    sizes = {(r["kind"], r["label"]): r["count"] for r in training.groupBy("kind", "label").agg(F.sum("n").alias("count")).collect()}
    if len({label for _, label in sizes}) < 2:
        return None
    weight = F.lit(1.0)
    for k, kind in enumerate(KINDS):
        if (k, 1.0) in sizes:
            share = FORM_WEIGHT * (1 + len(ALTERED[kind])) * sizes.get((k, 0.0), 0) / sizes[k, 1.0]
            weight = F.when((F.col("kind") == k) & (F.col("label") == 1), max(1.0, share)).otherwise(weight)
    training = training.withColumn("weight", weight * F.col("n"))
    fitted = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
    trees = CandidateTrees.read(fitted.toDebugString)
    reached = dict(
        fitted.transform(assembled.where("calibration and label = 1"))
        .groupBy("kind")
        .agg(F.percentile(vector_to_array("probability")[1], F.lit(1 - PASSING), F.col("n")))
        .collect()
    )
    # Halfway to the least score, as clear cases differ by little. A kind without confirmed examples adds nothing.
    trees.thresholds = [
        (LEAST_SCORE + max(LEAST_SCORE, reached[k])) / 2 if k in reached else 2.0 for k in range(len(KINDS))
    ]
    return trees


def _placed(kind: Column, span: Column) -> Column:
    return F.struct(span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end"))


def _with_spans(docs: DataFrame, trees: CandidateTrees | None) -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: all spans in order of place and kind."""
    rows = find_candidates(docs)
    named = [F.transform(F.col("_base")[kind], partial(_placed, F.lit(k))) for k, kind in enumerate(KINDS)]
    rows = rows.withColumn("_exact", F.array_sort(F.concat(*named)))
    if trees is None:
        return rows.withColumn("_spans", F.col("_exact"))
    further = F.filter(
        F.col("_candidates"),
        lambda c: ~F.exists(F.col("_exact"), lambda s: (s["kind"] == c["kind"]) & _overlaps(s, c)) & trees.passes(c),
    )
    further = F.transform(further, lambda c: _placed(c["kind"], c))
    return rows.withColumn("_spans", F.array_sort(F.concat("_exact", further)))


def _listed(spans: str) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(F.col(spans), lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for every row of ``docs``.

    ``n_<kind>`` count the matches of the exact patterns and ``base_sha256`` is a
    digest of them; ``spans`` lists these and the further spans, as
    ``kind:start:end`` in code points with exclusive ends. Null and empty texts
    have none. Only ``doc_id`` and ``text`` are read.
    """
    rows = _with_spans(docs.select("doc_id", "text"), learn(docs))
    counts = [F.size(F.col("_base")[kind]).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return rows.select(
        "doc_id",
        *[counts[KINDS.index(kind)] for kind in ("email", "ip", "card", "phone")],
        F.sha2(_listed("_exact"), 256).alias("base_sha256"),
        _listed("_spans").alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Overlapping spans become one, named after the first. All other columns,
    and texts without personal data, stay as they are.
    """
    rows = _with_spans(docs, learn(docs))
    text = F.col("text")

    def add(done: Column, span: Column) -> Column:
        label = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]"))
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] < done["at"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(between, label))
        )
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))
    )
    redacted = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, add, rest)).otherwise(text)
    return rows.withColumn("text", redacted).select(*docs.columns)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(load_table(spark, tables_dir, "documents"))
