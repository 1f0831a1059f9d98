"""Feature-engineering jobs with ``pyspark.ml.feature`` over passages, embeddings,
text messages and face records. Vectors are returned as ``array<double>`` columns."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (DCT, IDF, PCA, Binarizer, Bucketizer, CountVectorizer, CountVectorizerModel,
                                ElementwiseProduct, HashingTF, IndexToString, MinMaxScaler, NGram, Normalizer,
                                OneHotEncoder, QuantileDiscretizer, RegexTokenizer, RFormula, SQLTransformer,
                                StandardScaler, StopWordsRemover, Tokenizer, VectorAssembler, VectorIndexer,
                                VectorSlicer, Word2Vec)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_hour
from tessera.functions.vectors import as_doubles, to_array, to_vector
from tessera.operators.topics import count_terms, learn_topics
from tessera.plans.faces import face_records
from tessera.plans.points import colour_indexer, distinct_passages, speed_points
from tessera.session import run_dir, work_dir
from tessera.sources.tables import load

# ---- passages -------------------------------------------------------------------


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_passages(spark, data_dir, ["clxxbh", "speed_kmh"]).where(F.col("speed_kmh").isNotNull())


def binarize_speed(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """``fast`` = 1.0 when speed/100 is strictly above the threshold."""
    s = _speeds(spark, data_dir).withColumn("v", F.col("speed_kmh") / 100.0)
    out = Binarizer(threshold=threshold, inputCol="v", outputCol="fast").transform(s)
    return out.select("clxxbh", "speed_kmh", "fast")


SPEED_SPLITS = [float("-inf"), 30.0, 60.0, 90.0, 120.0, float("inf")]


def bucketize_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed band 0..4 for [−∞,30), [30,60), [60,90), [90,120), [120,∞)."""
    b = Bucketizer(splits=SPEED_SPLITS, inputCol="speed_kmh", outputCol="band")
    return b.transform(_speeds(spark, data_dir)).select("clxxbh", "speed_kmh", "band")


def quantile_discretize_report(spark: SparkSession, data_dir: str, buckets: int = 3, relative_error: float = 0.0005):
    """Equal-frequency speed bands from approximate quantiles; returns (bands, splits)."""
    s = _speeds(spark, data_dir)
    model = QuantileDiscretizer(numBuckets=buckets, inputCol="speed_kmh", outputCol="band",
                                relativeError=relative_error, handleInvalid="keep").fit(s)
    return model.transform(s).select("clxxbh", "speed_kmh", "band"), list(model.getSplits())


def quantile_discretize_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-frequency speed bands."""
    return quantile_discretize_report(spark, data_dir)[0]


def _colours(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_passages(spark, data_dir, ["clxxbh", "plate_color"]).where(F.col("plate_color").isNotNull())


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour index by descending frequency (ties alphabetical); the label list travels
    in the column's metadata."""
    model = colour_indexer("plate_color", "color_idx").fit(_colours(spark, data_dir))
    return model.transform(_colours(spark, data_dir)).select("clxxbh", "plate_color", "color_idx")


def index_to_string(spark: SparkSession, data_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Colour names restored from indexes, from the indexer's labels or a given list."""
    indexed = index_strings(spark, data_dir)
    conv = IndexToString(inputCol="color_idx", outputCol="restored")
    if labels is not None:
        conv = conv.setLabels(labels)
    return conv.transform(indexed).select("clxxbh", "color_idx", "restored")


def one_hot_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot colour index vectors with the last category dropped."""
    indexed = index_strings(spark, data_dir)
    model = OneHotEncoder(inputCols=["color_idx"], outputCols=["oh"], dropLast=True).fit(indexed)
    return model.transform(indexed).select("clxxbh", to_array("oh").alias("onehot"))


def _lane_speed_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    p = distinct_passages(spark, data_dir, ["clxxbh", "pass_time", "lane_no", "speed_kmh"])
    p = p.where(F.col("lane_no").isNotNull() & F.col("speed_kmh").isNotNull())
    return p.select("clxxbh", F.col("lane_no").cast("double").alias("lane"), "speed_kmh",
                    utc_hour("pass_time").cast("double").alias("hour"))


def index_vector_report(spark: SparkSession, data_dir: str, max_categories: int = 10):
    """Re-index categorical slots of (lane, speed, hour); returns (rows, category maps)."""
    rows = VectorAssembler(inputCols=["lane", "speed_kmh", "hour"], outputCol="v").transform(
        _lane_speed_hour(spark, data_dir))
    model = VectorIndexer(inputCol="v", outputCol="iv", maxCategories=max_categories).fit(rows)
    return model.transform(rows).select("clxxbh", to_array("iv").alias("indexed")), model.categoryMaps


def index_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passage vectors with slots of at most 10 distinct values re-indexed."""
    return index_vector_report(spark, data_dir)[0]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lane, speed, hour) as one vector, and the same with a constant 1.0 appended."""
    rows = _lane_speed_hour(spark, data_dir).withColumn("bias", F.lit(1.0))
    plain = VectorAssembler(inputCols=["lane", "speed_kmh", "hour"], outputCol="features")
    biased = VectorAssembler(inputCols=["lane", "speed_kmh", "hour", "bias"], outputCol="with_bias")
    out = Pipeline(stages=[plain, biased]).fit(rows).transform(rows)
    return out.select("clxxbh", to_array("features").alias("features"), to_array("with_bias").alias("with_bias"))


PASSAGE_SQL_STAGE = "SELECT clxxbh, lane_no, speed_kmh, lane_no + speed_kmh AS v3, lane_no * speed_kmh AS v4 FROM __THIS__"


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed columns added to every passage row by a SQL feature stage."""
    p = load(spark, data_dir, "passages", ["clxxbh", "lane_no", "speed_kmh"])
    return SQLTransformer(statement=PASSAGE_SQL_STAGE).transform(p)


SQL_TRANSFORM_SQL = ("SELECT clxxbh, lane_no, speed_kmh, (lane_no + speed_kmh)::DOUBLE AS v3, "
                     "(lane_no * speed_kmh)::DOUBLE AS v4 FROM passages")

# ---- embeddings ------------------------------------------------------------------

EMBEDDING_WIDTH = 64


def usable_embeddings(rows: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where((F.size("embedding") == EMBEDDING_WIDTH) & whole)


def embedding_vectors(spark: SparkSession, data_dir: str, names: bool = False) -> DataFrame:
    """``vec_id, v`` with each embedding as a 64-slot vector; slots named ``f1..f64`` if asked.

    Embeddings that are null, of another length, or hold a null or infinite entry or NaN are left out."""
    e = usable_embeddings(load(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    v = to_vector(F.col("embedding"))
    if names:
        meta = {"ml_attr": {"attrs": {"numeric": [{"idx": i, "name": f"f{i + 1}"} for i in range(EMBEDDING_WIDTH)]},
                            "num_attrs": EMBEDDING_WIDTH}}
        v = v.alias("v", metadata=meta)
    return e.select("vec_id", v.alias("v") if not names else v)


def slice_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot 1 picked by index, then the slot named ``f3``."""
    vec = embedding_vectors(spark, data_dir, names=True)
    out = VectorSlicer(inputCol="v", outputCol="s", indices=[1], names=["f3"]).transform(vec)
    return out.select("vec_id", to_array("s").alias("sliced"))


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding scaled to unit L1 norm and to unit maximum norm."""
    vec = embedding_vectors(spark, data_dir)
    l1 = Normalizer(p=1.0, inputCol="v", outputCol="l1").transform(vec)
    both = Normalizer(p=float("inf"), inputCol="v", outputCol="linf").transform(l1)
    return both.select("vec_id", to_array("l1").alias("l1"), to_array("linf").alias("linf"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot divided by its sample standard deviation, not centred."""
    vec = embedding_vectors(spark, data_dir)
    model = StandardScaler(inputCol="v", outputCol="s", withStd=True, withMean=False).fit(vec)
    return model.transform(vec).select("vec_id", to_array("s").alias("scaled"))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot rescaled to [0, 1]; a constant slot becomes 0.5."""
    vec = embedding_vectors(spark, data_dir)
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vec)
    return model.transform(vec).select("vec_id", to_array("s").alias("scaled"))


def elementwise_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot multiplied by the weight ``i mod 3``."""
    vec = embedding_vectors(spark, data_dir)
    weights = Vectors.dense([float(i % 3) for i in range(EMBEDDING_WIDTH)])
    out = ElementwiseProduct(scalingVec=weights, inputCol="v", outputCol="p").transform(vec)
    return out.select("vec_id", to_array("p").alias("product"))


def polynomial_expand(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """All monomials of degree 1..3 of slots 0, 1, 2: one row per vector and exponents."""
    e = load(spark, data_dir, "embeddings", ["vec_id", "embedding"]).select("vec_id", as_doubles("embedding").alias("x"))
    terms = [(a, b, c) for a in range(degree + 1) for b in range(degree + 1) for c in range(degree + 1)
             if 1 <= a + b + c <= degree]

    def power(col, n):
        out = F.lit(1.0)
        for _ in range(n):
            out = out * col
        return out

    x0, x1, x2 = F.col("x")[0], F.col("x")[1], F.col("x")[2]
    rows = F.array(*[F.struct(F.lit(a).alias("ea"), F.lit(b).alias("eb"), F.lit(c).alias("ec"),
                              (power(x0, a) * power(x1, b) * power(x2, c)).alias("value")) for a, b, c in terms])
    return e.select("vec_id", F.explode(rows).alias("t")).select("vec_id", "t.ea", "t.eb", "t.ec", "t.value")


def dct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthonormal DCT-II of every embedding."""
    vec = embedding_vectors(spark, data_dir)
    out = DCT(inverse=False, inputCol="v", outputCol="c").transform(vec)
    return out.select("vec_id", to_array("c").alias("coeffs"))


def pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Embeddings projected (uncentred) onto the top three principal components."""
    vec = embedding_vectors(spark, data_dir)
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    return model.transform(vec).select("vec_id", to_array("p").alias("projected"))


def chi_square_report(spark: SparkSession, data_dir: str, slots: int = 8):
    """Chi-square statistic of each sign feature ``embedding[j] > 0`` against the label.

    Returns ``(selected, per_row)``: the one-row table of the selected slot and its
    statistic (largest statistic, ties to the lower slot), and each row's value of
    the selected feature.
    """
    e = usable_embeddings(load(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])).where("label is not null")
    flags = F.array(*[F.when(F.col("embedding")[j] > 0, 1.0).otherwise(0.0) for j in range(slots)])
    rows = e.select("vec_id", F.col("label").cast("double").alias("label"), to_vector(flags).alias("features"))
    test = ChiSquareTest.test(rows, "features", "label", flatten=True)
    best = test.select(F.col("featureIndex").alias("slot"), F.col("statistic")).orderBy(
        F.col("statistic").desc(), F.col("slot").asc()).limit(1)
    slot = best.first()["slot"]
    per_row = rows.select("vec_id", to_array("features")[slot].alias("selected"))
    return best.select(F.col("slot").cast("int"), "statistic"), per_row


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sign feature of slots 0..7 most dependent on the label, with its statistic."""
    return chi_square_report(spark, data_dir)[0]

# ---- text ------------------------------------------------------------------------


def text_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message id with a payload: ``msg_id, payload``."""
    t = load(spark, data_dir, "text_msgs", ["msg_id", "payload"]).where(F.col("payload").isNotNull())
    return t.dropDuplicates(["msg_id"])


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tokenizer(inputCol="payload", outputCol="tokens").transform(text_documents(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at each whitespace character."""
    return _tokens(spark, data_dir).select("msg_id", "tokens")


def regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens split at every non-word character, empty pieces dropped."""
    tok = RegexTokenizer(inputCol="payload", outputCol="tokens", pattern="\\W", gaps=True, toLowercase=True,
                         minTokenLength=1)
    return tok.transform(text_documents(spark, data_dir)).select("msg_id", "tokens")


# English stop words removed by ``remove_stop_words`` (compared ignoring case).
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "he", "in", "is", "it", "its",
              "of", "on", "that", "the", "to", "was", "were", "will", "with"]


def remove_stop_words(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Tokens without stop words, ignoring case; other tokens keep their order."""
    rm = StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=words or STOP_WORDS,
                          caseSensitive=False, locale="en_US")
    return rm.transform(_tokens(spark, data_dir)).select("msg_id", "filtered")


def ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Consecutive token pairs joined by one space."""
    return NGram(n=n, inputCol="tokens", outputCol="bigrams").transform(_tokens(spark, data_dir)).select(
        "msg_id", "bigrams")


def _hashed(spark: SparkSession, data_dir: str, buckets: int) -> DataFrame:
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(_tokens(spark, data_dir))


def hashing_tf(spark: SparkSession, data_dir: str, buckets: int = 20) -> DataFrame:
    """Term counts hashed into 20 buckets (MurmurHash3, seed 42)."""
    return _hashed(spark, data_dir, buckets).select("msg_id", to_array("tf").alias("tf"))


def tf_idf(spark: SparkSession, data_dir: str, buckets: int = 20) -> DataFrame:
    """Hashed term counts weighted by ``ln((N + 1) / (df + 1))``."""
    tf = _hashed(spark, data_dir, buckets)
    model = IDF(inputCol="tf", outputCol="w").fit(tf)
    return model.transform(tf).select("msg_id", to_array("w").alias("tfidf"))


def count_vectorize_report(spark: SparkSession, data_dir: str, vocab_size: int = 3, min_df: int = 2):
    """Counts of the most frequent terms occurring in at least ``min_df`` messages.

    The vocabulary is chosen with aggregates (occurrences descending, then term) and
    handed to the vectoriser; returns ``(counts, vocabulary)``.
    """
    docs = _tokens(spark, data_dir)
    terms = docs.select("msg_id", F.explode("tokens").alias("term"))
    stats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("msg_id").alias("df"))
    vocab = [r["term"] for r in stats.where(F.col("df") >= min_df).orderBy(F.col("n").desc(), F.col("term").asc())
             .limit(vocab_size).collect()]
    model = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="c")
    return model.transform(docs).select("msg_id", to_array("c").alias("counts")), vocab


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, counts of the three most frequent terms found in at least two messages."""
    return count_vectorize_report(spark, data_dir)[0]


def count_known_terms(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``doc_id, term, count`` of the terms in ``vocabulary`` (one column, ``term``) in each text."""
    tokens = Tokenizer(inputCol="text", outputCol="tokens").transform(docs.where(F.col("text").isNotNull()))
    # equal tokens of a text stand together once sorted, so they are counted without a table of all terms in a task
    ordered = tokens.select("doc_id", F.sort_array("tokens").alias("t"))
    firsts = ordered.select("doc_id", "t", F.filter(F.sequence(F.lit(0), F.size("t") - 1), lambda i: (i == 0) | (
        F.get("t", i) != F.get("t", i - 1))).alias("at"))
    counted = firsts.select("doc_id", F.inline(F.transform("at", lambda i, n: F.struct(
        F.get("t", i).alias("term"), (F.coalesce(F.get("at", n + 1), F.size("t")) - i).cast("long").alias("count")))))
    counts = counted.repartition("doc_id", "term").groupBy("doc_id", "term").agg(F.sum("count").alias("count"))
    return counts.join(vocabulary.select("term").distinct(), "term", "left_semi").select("doc_id", "term", "count")


def known_term_counts(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Counts per document of given terms, by default those of at least two text messages."""
    if terms is None:
        used = _tokens(spark, data_dir).select("msg_id", F.explode(F.array_distinct("tokens")).alias("term"))
        vocabulary = used.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    else:
        vocabulary = spark.createDataFrame([(t,) for t in terms], "term string")
    return count_known_terms(load(spark, data_dir, "documents", ["doc_id", "text"]), vocabulary)


def word2vec(spark: SparkSession, data_dir: str, size: int = 3, min_count: int = 0, slots: int = 1 << 18,
             part_tokens: int = 1_000_000) -> DataFrame:
    """Per message, the average of learned 3-dimensional word vectors.

    Words are hashed into ``slots`` term slots, which bounds the vocabulary that Spark gathers, and
    trained in one partition for every ``part_tokens`` tokens."""
    slot = F.transform("tokens", lambda w: F.pmod(F.xxhash64(w), F.lit(slots)).cast("string"))
    docs = _tokens(spark, data_dir).select("msg_id", slot.alias("slots"))
    tokens = docs.agg(F.sum(F.size("slots"))).first()[0] or 0
    model = Word2Vec(vectorSize=size, minCount=min_count, inputCol="slots", outputCol="vec", seed=42,
                     numPartitions=tokens // part_tokens + 1).fit(docs)
    return model.transform(docs).select("msg_id", to_array("vec").alias("vector"))


def term_slots(terms: DataFrame, slots: int) -> DataFrame:
    """Add the ``slot`` that HashingTF gives each ``word``, without a vector of all slots for each."""
    hashed = HashingTF(inputCol="_words", outputCol="_slot", numFeatures=slots).transform(terms.withColumn("_words", F.array("word")))
    return hashed.withColumn("slot", F.unwrap_udt("_slot")["indices"][0]).drop("_words", "_slot")


def lda_report(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10, slots: int = 1 << 14):
    """Topics of the document table: returns (mixtures, topics, log_likelihood, log_perplexity).

    Every term counts: terms are hashed into ``slots`` term slots, and every round trains on
    all documents. A slot is shown by its most frequent term."""
    docs = Tokenizer(inputCol="text", outputCol="tokens").transform(
        load(spark, data_dir, "documents", ["doc_id", "text"]).where(F.col("text").isNotNull()))
    docs = StopWordsRemover(inputCol="tokens", outputCol="words").transform(docs)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=slots)
    # dealt anew, so that every round runs on all cores even if the table is one file
    counts = hashed.transform(docs).select("doc_id", "features").repartition("doc_id")
    work_dir(spark)
    counts = counts.checkpoint(eager=True)
    model = LDA(k=k, maxIter=max_iter, optimizer="online", subsamplingRate=1.0, seed=1).fit(counts)
    top = model.describeTopics(10)
    shown = {i for r in top.select("termIndices").collect() for i in r[0]}
    terms = docs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    terms = term_slots(terms, slots).where(F.col("slot").isin(*shown)).groupBy("slot").agg(
        F.max_by("word", F.struct("n", "word")).alias("word"))
    names = F.create_map(*[F.lit(x) for r in terms.collect() for x in (int(r["slot"]), r["word"])])
    topics = top.select("topic", F.transform("termIndices", lambda i: names[i.cast("int")]).alias("terms"), "termWeights")
    mixtures = model.transform(counts).select("doc_id", to_array("topicDistribution").alias("topics"))
    return mixtures, topics, model.logLikelihood(counts), model.logPerplexity(counts)


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of every document over ten learned topics."""
    return lda_report(spark, data_dir)[0]


def topic_term_report(spark: SparkSession, data_dir: str, topics: int = 3, sweeps: int = 20):
    """Topics of all documents by expectation-maximisation, every term included; returns
    (term weights, training objective at each sweep)."""
    docs = load(spark, data_dir, "documents", ["doc_id", "text"]).where(F.col("text").isNotNull())
    words = Tokenizer(inputCol="text", outputCol="tokens").transform(docs.withColumn("doc", F.monotonically_increasing_id()))
    weights, objective = learn_topics(count_terms(words), topics, sweeps)
    return weights.select("term", F.posexplode("weights").alias("topic", "weight")), objective


def topic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the occurrences of every term are shared out among three topics of the documents."""
    return topic_term_report(spark, data_dir)[0]


# ---- faces and points ------------------------------------------------------------


def r_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and dummy-coded features from ``age ~ gender + city`` over face records."""
    faces = face_records(load(spark, data_dir, "face_msgs", ["msg_id", "arrived_at", "payload"]))
    faces = faces.dropDuplicates(["msg_id"]).where(F.col("gender").isNotNull() & F.col("city").isNotNull())
    faces = faces.withColumn("age", F.col("age").cast("double"))
    model = RFormula(formula="age ~ gender + city", featuresCol="fv", labelCol="label",
                     stringIndexerOrderType="frequencyDesc").fit(faces)
    return model.transform(faces).select("msg_id", to_array("fv").alias("features"), "label")


def _point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_points(spark, data_dir).select("clxxbh", F.col("y").alias("label"), "x")


def libsvm_lines(points: DataFrame) -> DataFrame:
    """``label idx:value ...`` lines with 1-based indexes and zero values left out."""
    pairs = F.filter(F.transform(F.col("x"), lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"),
                                                                                  v.cast("string")))),
                     lambda s: s.isNotNull())
    return points.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " ")).alias("value"))


def libsvm_round_trip(spark: SparkSession, data_dir: str, num_features: int = 3) -> DataFrame:
    """Labelled points written as LIBSVM text and read back with a fixed feature width."""
    path = os.path.join(run_dir(spark, "libsvm_round_trip"), "points")
    libsvm_lines(_point_rows(spark, data_dir)).write.text(path)
    back = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return back.select("label", to_array("features").alias("features"))


def point_lines(points: DataFrame) -> DataFrame:
    """``label,x1 x2 x3`` lines with numbers in shortest round-trip form."""
    return points.select(F.concat(F.col("label").cast("string"), F.lit(","),
                                  F.array_join(F.col("x").cast("array<string>"), " ")).alias("value"))


def parse_points(lines: DataFrame, width: int = 3) -> DataFrame:
    """Dense labelled points from ``label,x1 x2 ...`` lines; malformed lines are skipped."""
    head = F.split(F.col("value"), ",", 2)
    label = head[0].try_cast("double")
    xs = F.split(F.get(head, 1), " ", -1)
    parsed = lines.select(label.alias("label"), F.transform(xs, lambda s: s.try_cast("double")).alias("features"))
    ok = (F.col("label").isNotNull() & (F.size("features") == width)
          & F.forall("features", lambda v: v.isNotNull()))
    return parsed.where(ok)


def point_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points written as ``label,x1 x2 x3`` text and parsed back."""
    path = os.path.join(run_dir(spark, "point_lines"), "lines")
    point_lines(_point_rows(spark, data_dir)).write.text(path)
    return parse_points(spark.read.text(path))


# DuckDB statements of exact results, used to test the jobs above.
BINARIZE_SPEED_SQL = """
SELECT DISTINCT clxxbh, speed_kmh, CASE WHEN speed_kmh / 100 > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS fast
FROM passages WHERE speed_kmh IS NOT NULL
"""

BUCKETIZE_SPEED_SQL = """
SELECT DISTINCT clxxbh, speed_kmh,
  (CASE WHEN speed_kmh < 30 THEN 0 WHEN speed_kmh < 60 THEN 1 WHEN speed_kmh < 90 THEN 2
        WHEN speed_kmh < 120 THEN 3 ELSE 4 END)::DOUBLE AS band
FROM passages WHERE speed_kmh IS NOT NULL
"""

INDEX_STRINGS_SQL = """
WITH p AS (SELECT DISTINCT clxxbh, plate_color FROM passages WHERE plate_color IS NOT NULL),
idx AS (SELECT plate_color, (row_number() OVER (ORDER BY count(*) DESC, plate_color) - 1)::DOUBLE AS color_idx
        FROM p GROUP BY plate_color)
SELECT clxxbh, plate_color, color_idx FROM p JOIN idx USING (plate_color)
"""

_EXPONENTS = ", ".join(f"{{'ea': {a}, 'eb': {b}, 'ec': {c}}}" for a in range(4) for b in range(4) for c in range(4)
                       if 1 <= a + b + c <= 3)
POLYNOMIAL_EXPAND_SQL = f"""
WITH e AS (SELECT vec_id, embedding[1]::DOUBLE AS a, embedding[2]::DOUBLE AS b, embedding[3]::DOUBLE AS c,
                  unnest([{_EXPONENTS}]) AS t FROM embeddings)
SELECT vec_id, t.ea::INTEGER AS ea, t.eb::INTEGER AS eb, t.ec::INTEGER AS ec,
       pow(a, t.ea) * pow(b, t.eb) * pow(c, t.ec) AS value
FROM e
"""

# Java's split drops empty pieces at the end, but gives one for an empty text.
KNOWN_TERM_COUNTS_SQL = r"""
WITH texts AS (SELECT 0 AS kind, msg_id AS id, lower(payload) AS x FROM (SELECT DISTINCT ON (msg_id) * FROM text_msgs WHERE payload IS NOT NULL)
               UNION ALL SELECT 1, doc_id, lower(text) FROM documents WHERE text IS NOT NULL),
tokens AS (SELECT kind, id, unnest(CASE WHEN x = '' THEN [''] WHEN regexp_full_match(x, '[\t-\r ]+') THEN []
             ELSE string_split_regex(regexp_replace(x, '[\t-\r ]+$', ''), '[\t-\r ]') END) AS term FROM texts)
SELECT id AS doc_id, term, count(*) AS count FROM tokens WHERE kind = 1 AND term IN (
  SELECT term FROM tokens WHERE kind = 0 GROUP BY term HAVING count(DISTINCT id) >= 2) GROUP BY ALL
"""
