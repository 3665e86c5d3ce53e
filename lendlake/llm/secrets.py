"""Secret detection and redaction using only built-in Spark functions.

A high-recall regex extracts candidates. A random forest, trained on labelled findings and compiled to a
SQL expression, then filters out false positives such as digests, identifiers and placeholders.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.expressions import (
    bind,
    column,
    safe_ratio,
    with_bound_columns,
    exclude_columns,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
MAX_TRAINING_ROWS = 100_000
TRAINING_TASKS = 4
TREES = 25
TREE_DEPTH = 9
THRESHOLD = 0.5
REDACTION = "[REDACTED]"
CONTEXT_CHARACTERS = 48

# Key names that indicate a credential, and key names that indicate other random-looking values.
SECRET_NAMES = "password passwd pwd passphrase secret token key apikey credentials auth bearer".split()
HARMLESS_NAMES = "sha sha1 sha256 md5 hash checksum digest commit revision etag integrity id uuid version".split()
# Words commonly used in identifiers and placeholders.
DICTIONARY = """
access account admin api app base build cache change class client code config content count create data date default
demo dummy environ error event example false file first form get handler here home host http image index info insert
item list load local main manager message name new none null number object only option page path process read redacted
replace request required response result sample server service set settings size state store string system table test
text time true type update user value view with word write your
""".split()

# Key prefixes used by well-known services.
_PROVIDER_PREFIX = r"^(A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|npm_|hf_|-----BEGIN)"
_EXAMPLE_PATH = (
    r"(?i)(?<![a-z])(?:tests?|docs?|examples?|samples?|fixtures?|mocks?)(?![a-z])"
)
_CONFIG_PATH = r"(?i)\.env|config|settings|deploy|credentials"
_VALUE_END = r"\s\x22'`:;,=<>(){}\[\]\\"
_VALUE_PART = rf"[^{_VALUE_END}@&]++|@(?![\w-]++[.:/])|&(?!\w++=)"
CANDIDATE_PATTERN = "|".join(
    [
        # A private key block.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        # A value after "=" or ":", up to a host name or the next URL query parameter.
        rf"(?<=[=: \x22'])(?<=[=:] ?[\x22']?)(?=[^{_VALUE_END}]{{6}})(?:{_VALUE_PART})++=*+",
        # A long token anywhere, unless it is an ordinary word.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?!.[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{10,}+)*+(?:={1,2}+(?![\w\x22']))?",
    ]
)

_RESULT_COLUMNS = ("n_candidates", "secrets", "redacted")


@dataclass(frozen=True)
class Forest:
    """A random forest compiled to SQL. Each tree maps a feature array `x` to 1 for a secret and 0 otherwise."""

    trees: tuple[str, ...]

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in `features_col`."""
        return F.expr(
            f"transform({features_col}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """Read reviewed findings from JSON Lines using `FINDINGS_SCHEMA`. Malformed records raise an error."""
    return spark.read.schema(FINDINGS_SCHEMA).json(path, mode="FAILFAST")


def train(findings: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Train a random forest on findings: a `value`, the text `before` and `after` it, its `path`, and `is_secret`.

    Uses a hash-based sample of at most `max_rows` rows. Rows with a null value or label are dropped,
    and at least one row must remain. Other nulls are treated as empty strings.
    """
    inputs = [
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    ]
    row_hash = F.xxhash64(*inputs)
    sample = (
        findings.dropna(subset=["value", "is_secret"]).orderBy(row_hash).limit(max_rows)
    )
    # Bagging draws random numbers per partition, so fixed partitioning and ordering give the same model on any cluster.
    sample = sample.repartition(TRAINING_TASKS, row_hash).sortWithinPartitions(row_hash)
    label = F.col("is_secret").cast("double").alias("label")
    train_df = sample.select(
        array_to_vector(extract_features(*inputs)).alias("features"), label
    ).cache()
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="0.5", seed=0
    )
    try:
        model = classifier.fit(train_df)
    finally:
        train_df.unpersist()
    return Forest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def scan(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row and return the `carry` columns, `n_candidates`, the detected `secrets` and the `redacted` text.

    Each secret has a zero-based `start` and a `length` in code points, and a `score` of at least `THRESHOLD`.
    Secret values are never returned. `path` optionally names the column that holds the source path.

    Null text has no candidates and stays null, a null path is treated as empty, and duplicate rows are scanned
    independently. Text without secrets is returned unchanged. Requires no shuffle.
    """
    carry_struct = F.struct(*map(column, exclude_columns(carry, _RESULT_COLUMNS)))
    source_path = F.coalesce(column(path), F.lit("")) if path else F.lit("")
    df = docs.select(
        carry_struct.alias("carried"),
        F.col("text").alias("text"),
        source_path.alias("path"),
    )
    values = F.col("values")
    gaps = F.col("gaps")
    scores = F.col("scores")

    def featurize(value: Column, i: Column) -> Column:
        before = F.concat_ws("", F.get(values, i - 1), gaps[i])
        return extract_features(value, before, gaps[i + 1], F.col("path"))

    df = with_bound_columns(
        df,
        values=F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(CANDIDATE_PATTERN), 0
        ),
    )
    df = with_bound_columns(
        df, gaps=F.when(F.size(values) > 0, F.split("text", CANDIDATE_PATTERN))
    )
    df = df.withColumn("described", F.transform(values, featurize))
    df = with_bound_columns(df, scores=forest.scores("described"))

    masked = F.zip_with(
        values,
        scores,
        lambda value, score: F.when(score >= THRESHOLD, REDACTION).otherwise(value),
    )
    redacted_text = F.array_join(
        F.zip_with(gaps, masked, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
    results = (
        F.size(values).cast("long"),
        _locate_secrets(values, gaps, scores),
        F.coalesce(redacted_text, "text"),
    )
    return df.withColumns(dict(zip(_RESULT_COLUMNS, results))).select(
        "carried.*", *_RESULT_COLUMNS
    )


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the numeric feature array for a candidate."""
    preceding = F.right(before, F.lit(CONTEXT_CHARACTERS))
    following = F.left(after, F.lit(CONTEXT_CHARACTERS))

    def count_chars(pattern: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))

    def follows_key_name(names: list[str]) -> Column:
        return preceding.rlike(
            rf"(?i)(?:{'|'.join(names)})[\x22']? ?(?:[=:]|(?<=bearer ))\W*$"
        )

    length = F.length(value)
    class_transition = r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
    features = [
        length,
        # Transition rates: between character classes, letters and digits, and consonants and vowels.
        safe_ratio(count_chars(class_transition), length),
        safe_ratio(count_chars(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"), length),
        safe_ratio(
            count_chars(r"(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"),
            length,
        ),
        # Character distribution and provider prefix.
        *[
            safe_ratio(count_chars(pattern), length)
            for pattern in ("[0-9]", "[A-Z]", "[^A-Za-z0-9]", "[0-9a-f-]")
        ],
        F.size(F.array_distinct(F.split(value, ""))),
        value.rlike(_PROVIDER_PREFIX),
        # Dictionary coverage.
        safe_ratio(
            count_chars(
                f"(?i){'|'.join(sorted(DICTIONARY + SECRET_NAMES, key=len, reverse=True))}"
            ),
            length,
        ),
        # Source path.
        path.rlike(_EXAMPLE_PATH),
        path.rlike(_CONFIG_PATH),
        # Surrounding context.
        follows_key_name(SECRET_NAMES),
        follows_key_name(HARMLESS_NAMES),
        preceding.rlike(r"://[^\s/]*:$") & following.startswith("@"),
        following.rlike(r"^[\x22']"),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile the subtree starting at the next line of a tree's debug string into nested SQL IF expressions."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: ([01])\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _locate_secrets(
    values: Column, gaps: Column, scores: Column, block_size: int = 256
) -> Column:
    """Return the start, length and score of each secret.

    Lengths are pre-aggregated in blocks of `block_size` to keep prefix sums fast when there are many candidates.
    """

    def sum_slice(lengths: Column, offset: Column, count: Column | int) -> Column:
        return F.aggregate(
            F.slice(lengths, offset + 1, count),
            F.lit(0),
            lambda acc, length: acc + length,
        )

    def get_indices(items: Column) -> Column:
        return F.transform(items, lambda _, i: i)

    def build_spans(segment_lengths: Column) -> Column:
        def build_span(block_sums: Column, i: Column) -> Column:
            block = (i / block_size).cast("int")
            length = F.length(values[i])
            end = sum_slice(block_sums, F.lit(0), block) + sum_slice(
                segment_lengths, block * block_size, i % block_size + 1
            )
            return F.struct(
                (end - length).alias("start"),
                length.alias("length"),
                scores[i].alias("score"),
            )

        block_starts = F.filter(get_indices(scores), lambda i: i % block_size == 0)
        secret_indices = F.filter(get_indices(scores), lambda i: scores[i] >= THRESHOLD)
        return bind(
            F.transform(
                block_starts,
                lambda start: sum_slice(segment_lengths, start, block_size),
            ),
            lambda block_sums: F.transform(
                secret_indices, lambda i: build_span(block_sums, i)
            ),
        )

    return bind(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
        build_spans,
    )
