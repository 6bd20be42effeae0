"""Sentence pairs for a translation model: parsing, word indexes, padded id sequences.

Word ids are assigned by a global frequency ranking (`global_rank`, no
single-partition window); encoding is an explode, a join to the index and an
ordered collect per sentence, whose size is bounded by the sentence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.text import replace_chars
from assay.operators.ranking import global_rank
from assay.operators.sequences import pad_left, pad_right
from assay.operators.word_translation import best_translations, learn_translations
from assay.session import read_table, run_folder
from assay.sources.vector_text import parse_vector_lines

# Characters replaced by spaces before splitting sentences into words.
SOURCE_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'
# Target filters: the same set plus the inverted question mark, keeping < and > for <sos>/<eos>.
TARGET_FILTERS = '!"#$%&()*+,-./:;=?@[\\]^_`{|}~\t\n¿'
START, END = "<sos>", "<eos>"
KEEP_SHARE = 0.8
TEST_PERCENT = 20
DIM = 50


def parse_pairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, quarantine): tab lines stripped of trailing white space and split on tabs."""
    tabbed = lines.where(F.col("line").contains("\t"))
    fields = F.split(F.regexp_replace("line", r"[\s]+$", ""), "\t", -1)
    parsed = tabbed.select("line_no", fields.alias("f"))
    pairs = parsed.where(F.size("f") == 2).select("line_no", F.col("f")[0].alias("source"),
                                                  F.col("f")[1].alias("target"))
    quarantine = parsed.where(F.size("f") != 2).select("line_no", F.size("f").alias("fields"))
    return pairs, quarantine


def words_of(col, filters: str):
    """Lower-case, filtered characters to spaces, split on spaces, empty pieces dropped."""
    return F.filter(F.split(replace_chars(F.lower(col), filters), " "), lambda w: w != "")


def word_index(texts: DataFrame, keep_share: float = KEEP_SHARE) -> tuple[DataFrame, int]:
    """((word, id, count), V) from texts (order..., words): ids from 1 by count, ties by first appearance;
    ids below floor(keep_share * V) are kept. `texts` has columns `o` (appearance order struct) and `words`."""
    occ = texts.select("o", F.posexplode("words").alias("pos", "word"))
    stats = occ.groupBy("word").agg(F.count("*").alias("count"),
                                    F.min(F.struct("o", "pos")).alias("first"))
    ranked = global_rank(stats, [F.col("count").desc(), F.col("first").asc()], "id").cache()
    V = ranked.count()
    limit = int(keep_share * V)
    return ranked.where(F.col("id") < limit).select("word", F.col("id").cast("int").alias("id"), "count"), V


def encode(texts: DataFrame, key: str, index: DataFrame, out: str) -> DataFrame:
    """(key, out): word ids in order, words without a kept id removed."""
    occ = texts.select(key, F.posexplode("words").alias("pos", "word"))
    ids = occ.join(index.select("word", "id"), "word")
    seqs = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("s"))
    return (texts.select(key).join(seqs, key, "left")
            .select(key, F.coalesce(F.transform("s", lambda x: x["id"]), F.array().cast("array<int>")).alias(out)))


def decode(ids: DataFrame, key: str, index: DataFrame, out: str) -> DataFrame:
    """(key, out): the words of id sequences (key, ids) joined by spaces; ids that the index lacks vanish."""
    words = (ids.select(key, F.posexplode("ids").alias("pos", "id")).join(index.select("id", "word"), "id").groupBy(key)
             .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("w")))
    return ids.select(key).join(words, key, "left").select(key, F.coalesce(F.array_join(F.col("w.word"), " "), F.lit("")).alias(out))


def _pairs(spark: SparkSession, data_dir: str):
    return parse_pairs(read_table(spark, data_dir, "sentence_pairs"))


def _source_index(pairs: DataFrame):
    texts = pairs.select(F.struct("line_no").alias("o"), "line_no", words_of(F.col("source"), SOURCE_FILTERS).alias("words"))
    index, V = word_index(texts)
    return texts, index, V


def _decoder_texts(pairs: DataFrame) -> DataFrame:
    """The words of every target sentence twice: behind a start mark (o.t = 0) and before an end mark (1)."""
    dec_in = F.concat(F.lit(f"{START} "), F.col("target"))
    dec_out = F.concat(F.col("target"), F.lit(f" {END}"))
    return pairs.select("line_no", F.struct(F.lit(0).alias("t"), "line_no").alias("o"),
                             words_of(dec_in, TARGET_FILTERS).alias("words")).unionByName(
        pairs.select("line_no", F.struct(F.lit(1).alias("t"), "line_no").alias("o"),
                     words_of(dec_out, TARGET_FILTERS).alias("words")))


def parallel_text_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target sentences of well-formed lines; other tab lines are quarantined."""
    pairs, quarantine = _pairs(spark, data_dir)
    quarantine.write.mode("overwrite").parquet(f"{run_folder(spark, 'parallel_text_read')}/quarantine")
    return pairs


def source_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked source word index keeping the most frequent 80% of ids; writes a report."""
    pairs, _ = _pairs(spark, data_dir)
    texts, index, V = _source_index(pairs)
    index = index.cache()
    longest = encode(texts, "line_no", index, "ids").agg(F.max(F.size("ids"))).first()[0] or 0
    spark.createDataFrame([(V, int(longest))], "vocabulary_size long, longest_sentence int").write.mode(
        "overwrite").parquet(f"{run_folder(spark, 'source_word_index')}/report")
    return index


def translation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-padded encoder ids and right-padded decoder input/target ids for every pair."""
    pairs, _ = _pairs(spark, data_dir)
    pairs = pairs.cache()
    src_texts, src_index, src_v = _source_index(pairs)
    enc = encode(src_texts, "line_no", src_index, "enc").cache()
    tgt_texts = _decoder_texts(pairs)
    tgt_index, tgt_v = word_index(tgt_texts)
    tgt_index = tgt_index.cache()
    din = encode(tgt_texts.where(F.col("o.t") == 0), "line_no", tgt_index, "din")
    dout = encode(tgt_texts.where(F.col("o.t") == 1), "line_no", tgt_index, "dout")
    lens = enc.agg(F.max(F.size("enc"))).first()[0] or 0
    both = din.join(dout, "line_no").cache()
    dlen = both.agg(F.max(F.greatest(F.size("din"), F.size("dout")))).first()[0] or 0
    folder = run_folder(spark, "translation_examples")
    tgt_index.write.mode("overwrite").parquet(f"{folder}/target_index")
    spark.createDataFrame([(src_v, tgt_v, int(lens), int(dlen))],
                          "source_vocabulary long, target_vocabulary long, max_source int, max_target int").write.mode(
        "overwrite").parquet(f"{folder}/report")
    return enc.join(both, "line_no").select(
        "line_no", pad_left(F.col("enc"), lens).alias("encoder_input"),
        pad_right(F.col("din"), dlen).alias("decoder_input"), pad_right(F.col("dout"), dlen).alias("decoder_target"))


def sentence_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of the sentence pairs, translated word by word as learned from the others.

    Saves the learned chances with their words as the table `translations`.
    """
    pairs = _pairs(spark, data_dir)[0].cache()
    source_texts, source_index, _ = _source_index(pairs)
    target_index = word_index(_decoder_texts(pairs))[0].where(~F.col("word").isin(START, END)).cache()
    target_texts = pairs.select("line_no", words_of(F.col("target"), TARGET_FILTERS).alias("words"))
    encoded = encode(source_texts, "line_no", source_index, "source_ids").join(
        encode(target_texts, "line_no", target_index, "target_ids"), "line_no")
    ranked = global_rank(encoded, [F.col("line_no")], "place").cache()
    n_train = ranked.count() * (100 - TEST_PERCENT) // 100
    learned = learn_translations(ranked.where(F.col("place") <= n_train).withColumnRenamed("line_no", "pair"))
    path = f"{run_folder(spark, 'sentence_translation')}/translations"
    (learned.join(source_index.select(F.col("id").alias("source"), F.col("word").alias("source_word")), "source")
     .join(target_index.select(F.col("id").alias("target"), F.col("word").alias("target_word")), "target").write.parquet(path))
    best = best_translations(spark.read.parquet(path))
    test = ranked.where(F.col("place") > n_train)
    words = test.select("line_no", F.posexplode("source_ids").alias("pos", "source")).join(best, "source").groupBy("line_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", "target"))).alias("w"))
    translated = test.select("line_no").join(words, "line_no", "left").select("line_no", F.col("w.target").alias("ids"))
    expected = test.select("line_no", F.col("target_ids").alias("ids"))
    return (pairs.select("line_no", "source").join(decode(translated, "line_no", target_index, "translation"), "line_no")
            .join(decode(expected, "line_no", target_index, "expected"), "line_no"))


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrained vector per source token id; zeros and found=false for id 0 and unknown words."""
    pairs, _ = _pairs(spark, data_dir)
    _, index, _ = _source_index(pairs)
    vecs = parse_vector_lines(read_table(spark, data_dir, "vector_lines"), DIM)
    first = vecs.groupBy("word").agg(F.min_by("vector", "line_no").alias("vector"))
    ids = index.select("id", F.col("word").alias("token")).unionByName(
        spark.createDataFrame([(0, None)], "id int, token string"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), DIM)
    return ids.join(first, ids["token"] == first["word"], "left").select(
        "id", "token", F.coalesce("vector", zeros).alias("vector"), F.col("vector").isNotNull().alias("found"))



PARALLEL_TEXT_READ_SQL = r"""
WITH t AS (SELECT line_no, string_split(regexp_replace(line, '\s+$', ''), chr(9)) AS f FROM sentence_pairs
           WHERE contains(line, chr(9)))
SELECT line_no, f[1] AS source, f[2] AS target FROM t WHERE len(f) = 2
"""
