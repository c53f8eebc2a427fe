"""Find credentials in texts and remove false positives with a random forest.

Long tokens with a digit, web tokens, and values assigned to names like
``password`` (with or without blanks between), are candidates. A forest trained on labelled findings judges each one by its length,
character transitions, dictionary coverage, path and neighbouring words. The
trained trees become arrays that a Column expression walks, so candidates are
found, judged and redacted within their own row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.words import words
from snapdiff.session import checkpoint_root

_NAME = r"(?i:pass(?:word|wd)?|pwd|secret|token|api_?key|access_?key|credentials?)"
#: A long token with a digit, unless it is itself the name of a value.
LONG_TOKEN = (r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]{16,}+"
              rf"(?!(?<={_NAME})[\"']?[=:])={{0,2}}")
#: A signed or encrypted web token, with all its parts.
WEB_TOKEN = r"(?<![A-Za-z0-9_\-])eyJ[A-Za-z0-9_\-]{5,}+(?:\.{1,2}[A-Za-z0-9_\-]++){1,4}"
#: A value assigned to a credential's name. It ends before the next parameter of a query string.
ASSIGNED = (rf"(?<={_NAME}[\"']?[=:]{{1,2}}>?[\"']?)(?![=:>]|[^\s\"',;]{{0,7}}&[\w.\-]+=)"
            r"[^\s\"',;]{8,}?(?=&[\w.\-]+=|[\s\"',;]|\z)")
#: What comes before a candidate, and the candidate.
CANDIDATE = rf"(?s)\G(.*?)({ASSIGNED}|{WEB_TOKEN}|{LONG_TOKEN})"
#: Words that name a credential, and words that name other long values.
CREDENTIAL_NAMES = r"(?i)pass(word|wd|phrase)?|pwd|secret|token|api_?key|access_?key|credential|auth|bearer|private"
OTHER_NAMES = r"(?i)commit|revision|sha\d*|md5|checksum|digest|hash|uuid|guid|etag|order|invoice|isbn|example|sample|placeholder"
#: Prefixes that issuers give to their keys.
ISSUED = r"^(eyJ|AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|sk_live_|sk-|npm_)"
#: Frequent syllables and words of names and prose.
DICTIONARY = (r"(?i)(tion|ment|able|port|time|name|user|file|data|test|page|list|code|view|form|item|type|main|path|"
              r"home|index|image|build|event|model|config|change|example|number|server|value|table|over|with|from|"
              r"ing|the|and|ver|con|pro|est|ent|her|ion|ate|men|ers)")
THRESHOLD = 0.5
#: Most labelled findings that a forest is trained on.
MAX_FINDINGS = 20_000
STARTER_FINDINGS = 6_000


def _candidates(word: Column, before: Column) -> Column:
    """All parts of a word that may be credentials: value, lead (what names it in the word) and before.

    ``before`` is the two words ahead. If they end in a credential's name and the
    value is assigned to it, the word is read as if there were no blanks between.
    """
    name = F.when(word.rlike("^[=:]"), F.regexp_extract(before, rf"{_NAME}[\"']?$", 0)).otherwise(
        F.regexp_replace(F.regexp_extract(before, rf"{_NAME}[\"']?\s?[=:]{{1,2}}>?$", 0), " ", ""))
    text = F.concat(name, word)
    leads, values = (F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(group)) for group in (1, 2))
    found = F.zip_with(leads, values, lambda lead, value: F.struct(lead.alias("lead"), value.alias("value")))
    return F.transform(found, lambda item, i: F.struct(
        item["value"].alias("value"), F.regexp_replace(item["lead"], r"(?s)^.*[,;&?{}]", "").alias("lead"),
        F.when(i == 0, before).otherwise("").alias("before")))


def _features(item: Column) -> dict[str, Column]:
    """Numbers that tell credentials from other values, for one of the candidates."""
    value, lead = item["value"], item["lead"]
    length = F.length(value)
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    context = F.concat_ws(" ", item["before"], F.regexp_replace(lead, "://.*", " "))
    features = {
        "length": length,
        "transitions": changes / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "dictionary": 1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / length,
        "path": F.regexp_count(F.concat(lead, value), F.lit(r"/|\\|\.")),
        "dashes": F.regexp_count(value, F.lit("[-_]")),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(20)),
        "issued": value.rlike(ISSUED),
        "credential_name": context.rlike(CREDENTIAL_NAMES),
        "other_name": context.rlike(OTHER_NAMES),
    }
    return {name: column.cast("double") for name, column in features.items()}


def starter_findings(spark: SparkSession, n: int = STARTER_FINDINGS) -> DataFrame:
    """Labelled findings to start with, until a team has labelled its own.

    All values are invented: hashes of row numbers, cut to the forms of keys,
    passwords, checksums, ids, file names and addresses. Returns before, word and
    is_secret.
    """
    ids = spark.range(n).select(
        "id", F.sha2(F.concat(F.lit("finding"), F.col("id")), 512).alias("hexes"),
        F.pmod(F.xxhash64("id"), F.lit(28)).cast("int").alias("size"))
    ids = ids.withColumn("letters", F.regexp_replace(F.base64(F.unhex("hexes")), "[+/=]", "x"))
    hexes, letters, size = F.col("hexes"), F.col("letters"), F.col("size")

    def pick(*options: str) -> Column:
        return F.get(F.split(F.lit("|".join(options)), r"\|"), size % len(options))

    def part(text: Column, start: int, length: int | Column) -> Column:
        return text.substr(F.lit(start), F.lit(length) if isinstance(length, int) else length)

    prose = pick("the", "und", "que", "thereon", "mention", "see", "")
    name = pick("password", "token", "secret", "api_key", "passwd", "access_key")
    password = F.concat(pick("hunter", "dragon", "Summer", "blue", "Tr0ub4", "xK"), F.pmod("id", F.lit(97)), pick("!", "#", "&", "$", "?"),
                        part(letters, 1, size % 7 + 2))
    ways = [
        (F.concat_ws(" ", prose, F.concat(name, F.lit(":"))), password, True),
        (F.concat_ws(" ", name, F.lit("=")), F.concat(F.lit('"'), password, F.lit('"')), True),
        (prose, F.concat(name, F.lit("="), password), True),
        (prose, F.concat(F.lit("eyJ"), part(letters, 1, size + 12), F.lit("."), part(letters, 20, size + 20), F.lit("."), part(letters, 40, 43)), True),
        (F.concat_ws(" ", prose, F.concat(name, F.lit(":"))), pick(
            "required", "authentication", "something", "mandatory.", "configuration", "described", "administrator", "information", "generated"), False),
        (F.concat_ws(" ", name, F.lit("=")), pick(
            "os.environ[DB_PASSWORD]", "getpass.getpass()", "config.get(token)", "settings.API_KEY", "request.headers", "${DB_PASSWORD}", "********"), False),
        (prose, F.concat(F.lit("AKIA"), F.upper(part(letters, 1, 16))), True),
        (prose, F.concat(name, F.lit("="), part(hexes, 1, size + 12)), True),
        (F.concat_ws(" ", name, F.lit("=")), F.concat(F.lit('"'), part(hexes, 1, size + 16), F.lit('"')), True),
        (F.concat_ws(" ", prose, F.concat(name, F.lit(":"))), part(letters, 1, size + 16), True),
        (prose, F.concat(pick("ghp_", "glpat-", "xoxb-", "sk_live_", "npm_"), part(letters, 1, 36)), True),
        (F.concat_ws(" ", prose, pick("commit", "sha256", "md5", "checksum", "etag", "revision")), part(hexes, 1, size + 16), False),
        (prose, F.concat_ws("-", part(hexes, 1, 8), part(hexes, 9, 4), part(hexes, 13, 4), part(hexes, 17, 12)), False),
        (prose, F.concat(F.lit("https://example.org/"), pick("images/", "user/", "file/"), part(hexes, 1, size + 8), F.lit(".html")), False),
        (F.concat_ws(" ", prose, pick("order", "", "invoice", "number")), F.translate(part(hexes, 1, 18), "abcdef", "123456"), False),
        (prose, F.concat(pick("configuration", "thattention", "mention_over", "test-example-"), F.pmod("id", F.lit(999)), pick("information", "_index_file", "-table")), False),
        (prose, F.concat(name, F.lit("="), pick("changeme_example", "your_password_here", "xxxxxxxxxxxx", "********", "<password_value>")), False),
        (prose, part(hexes, 1, 40), False),
    ]
    parts = [ids.where(F.col("id") % len(ways) == i)
             .select(before.alias("before"), word.alias("word"), F.lit(secret).alias("is_secret"))
             for i, (before, word, secret) in enumerate(ways)]
    return reduce(DataFrame.union, parts)


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees: a leaf leads to itself, and ``share`` is its share of secrets."""

    roots: list[int]
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    share: list[float]
    depth: int

    def column(self) -> Column:
        """The forest as a constant struct of arrays."""
        def array(name: str, kind: str) -> Column:
            text = ",".join(map(repr, getattr(self, name)))
            return F.split(F.lit(text), ",").cast(f"array<{kind}>").alias(name)

        return F.struct(*[array(name, "int") for name in ("roots", "feature", "left", "right")],
                        *[array(name, "double") for name in ("threshold", "share")])

    def score(self, forest: Column, features: Column) -> Column:
        """Mean share of secrets in the leaves that an array of features reaches."""
        def leaf(root: Column) -> Column:
            return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), root, lambda node, _: F.when(
                F.get(features, F.get(forest["feature"], node)) <= F.get(forest["threshold"], node),
                F.get(forest["left"], node)).otherwise(F.get(forest["right"], node)))

        return F.aggregate(forest["roots"], F.lit(0.0), lambda total, root: total + F.get(forest["share"], leaf(root))
                           ) / len(self.roots)


def train_forest(findings: DataFrame, trees: int = 15, depth: int = 6, limit: int = MAX_FINDINGS) -> Forest:
    """Train on findings (before, word, is_secret), at most ``limit`` of them picked by hash.
    """
    checkpoint_root(findings.sparkSession)
    rows = (findings.where("word is not null and is_secret is not null").orderBy(F.xxhash64("before", "word")).limit(limit)
            .withColumn("item", F.get(_candidates(F.col("word"), F.coalesce("before", F.lit(""))), F.lit(0))).where("item is not null"))
    features = _features(F.col("item"))
    names = list(features)
    table = VectorAssembler(inputCols=names, outputCol="features").transform(
        rows.select(F.col("is_secret").cast("double").alias("label"), *[c.alias(name) for name, c in features.items()]))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        table.select("label", "features").coalesce(1).checkpoint())
    nodes: list[list] = []

    def read(node) -> int:
        """Add a node and those below it; returns its index."""
        index = len(nodes)
        nodes.append([0, 0.0, index, index, 0.0])
        if node.getClass().getSimpleName() == "LeafNode":
            counts = list(node.impurityStats().stats())
            nodes[index][4] = counts[1] / sum(counts)
        else:
            split = node.split()
            nodes[index][:4] = split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())
        return index

    roots = [read(tree._call_java("rootNode")) for tree in model.trees]
    feature, threshold, left, right, share = map(list, zip(*nodes))
    return Forest(roots, feature, threshold, left, right, share, depth)


def _findings(text: Column, forest: Forest) -> Column:
    """The candidates of a text that the forest takes for secrets: value, word_index and score."""
    nodes = forest.column()
    tokens = F.when(text.rlike(rf"{_NAME}[\"']?\s*[=:]|{WEB_TOKEN}|{LONG_TOKEN}"), words(text)).otherwise(F.array().cast("array<string>"))

    def judge(item: Column) -> Column:
        features = F.array(*_features(item).values())
        score = F.get(F.transform(F.array(features), lambda f: forest.score(nodes, f)), 0)
        return F.struct(item["value"].alias("value"), item["word_index"].alias("word_index"), score.alias("score"))

    def found(tokens: Column) -> Column:
        long = F.filter(F.transform(tokens, lambda word, i: F.struct(word.alias("word"), i.alias("word_index"))),
                        lambda item: F.length(item["word"]) >= 8)
        candidates = F.flatten(F.transform(long, lambda item: F.transform(
            _candidates(item["word"], F.concat_ws(" ", F.get(tokens, item["word_index"] - 2), F.get(tokens, item["word_index"] - 1))),
            lambda found: found.withField("word_index", item["word_index"]))))
        return F.filter(F.transform(candidates, judge), lambda item: item["score"] >= THRESHOLD)

    return F.get(F.transform(F.array(tokens), found), 0)


def secret_findings(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each secret in each row: doc_id, word_index, value and score.

    NULL and empty texts have none. Repeated secrets and rows are each reported.
    Other columns are not read.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), _findings(F.col(text_col), forest).alias("found"))
    return found.select("doc_id", F.inline("found")).select("doc_id", "word_index", "value", "score")


def redact_secrets(text: Column, forest: Forest, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by a mark."""
    # Longest first, as one secret may be a part of another.
    values = F.array_sort(F.transform(_findings(text, forest), lambda item: F.struct((-F.length(item["value"])).alias("order"), item["value"].alias("value"))))
    return F.aggregate(values, text, lambda done, item: F.replace(done, item["value"], F.lit(mark)))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_findings(spark.read.parquet(f"{sf_dir}/documents.parquet"), train_forest(starter_findings(spark)))
