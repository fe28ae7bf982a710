"""I-Match fingerprints (Chowdhury et al., 2002; Kołcz et al., 2004) using only Spark built-in functions.

The lexicon contains the terms within an inverse document frequency (IDF) band, which excludes uninformative
common terms and rare terms that may be typos. A document's signature is the hash of its sorted, distinct
lexicon terms. Changing one term changes the signature, so extra signatures are computed over random lexicon
subsets, only some of which an edit affects. Subset sizes decrease geometrically, so that some subsets
contain just a few of a document's terms regardless of its length.

Some documents have low lexicon coverage, such as near duplicates so numerous that their terms count as
common. These also get signatures over subsets of all their terms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import join_document_results, stage, select_texts

# Lexicons up to this size are inlined in the query plan to avoid a shuffle. Regardless of corpus size, the IDF
# band limits the lexicon to exp(upper bound) times the average number of terms per document.
MAX_LISTED_TERMS = 100_000
# Terms are 8-byte hashes. Larger lexicons use a shuffle join.
MAX_BROADCAST_TERMS = 2_000_000
# Subset size shrinks by a factor of exp(_SUBSET_SPREAD) every ``n_subsets`` subsets, down to a single hash.
_SUBSET_SPREAD = 4
# Documents with less than this fraction of their terms in the lexicon also get signatures over all their terms.
_SPARSE_FRACTION = 1 / 3


def _extract_terms() -> Column:
    """Split ``text`` into distinct lowercase alphanumeric terms."""
    return F.array_remove(
        F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), ""
    )


def _subset_signatures(terms: Column, n_subsets: int) -> Column:
    """Return one signature per non-empty subset. Subsets are hash ranges, so each is a slice of the sorted terms."""

    def subset_id(term: Column) -> Column:
        tail_fraction = (2**63 - 1 - term + 1.0) / 2.0**63
        return (-n_subsets / _SUBSET_SPREAD * F.log(tail_fraction)).cast("long")

    def find_run_ends(subsets: Column) -> Column:
        return F.array_compact(
            F.transform(
                subsets, lambda x, i: F.when(~x.eqNullSafe(F.get(subsets, i + 1)), i)
            )
        )

    def hash_runs(run_ends: Column) -> Column:
        def hash_run(end: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
            digest = F.xxhash64(F.slice(terms, prev_end + 2, end - prev_end))
            return F.shiftleft(subset_id(terms[end]), 32) + F.shiftrightunsigned(
                digest, 32
            )

        return F.transform(run_ends, hash_run)

    # Wrap intermediate results in a single-element array so that each step is evaluated only once.
    return F.transform(
        F.transform(F.array(F.transform(terms, subset_id)), find_run_ends), hash_runs
    )[0]


class Lexicon:
    """The terms whose corpus-wide IDF, ``ln(document count / document frequency)``, is within ``idf_band``.

    Identical texts count once. Terms found in only one text are excluded, since they cannot produce a match.
    """

    def __init__(
        self,
        documents: DataFrame,
        idf_band: tuple[float, float] = (2.0, 7.0),
        seed: int = 0,
    ):
        texts = select_texts(documents)
        representatives = (
            texts.groupBy(F.md5("text"))
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        texts = join_document_results(texts, representatives).select("row.text")
        self._seed = seed
        self._n_documents = texts.count()
        terms = texts.select(F.explode(_extract_terms()).alias("term")).select(
            self._hashed("term").alias("term")
        )
        doc_freqs = terms.groupBy("term").agg(F.count("*").alias("holders"))
        in_band = F.log(self._n_documents / F.col("holders")).between(*idf_band)
        self.terms = stage(doc_freqs.filter(in_band & (F.col("holders") > 1)))
        self.size = self.terms.count()

    def fingerprints(
        self, documents: DataFrame, n_subsets: int = 64, **further: Column
    ) -> DataFrame:
        """Return ``doc_id``, the lexicon term count ``n_terms`` and ``signatures`` for each document.

        ``further`` specifies extra output columns computed from ``text``.

        The first signature covers the whole lexicon. It is followed by one for each subset containing any of
        the document's terms, with the subset id in the upper 32 bits. If fewer than a third of the terms are
        in the lexicon, subset signatures over all terms are appended, bitwise inverted to make them negative.
        If none are, the first signature also covers all terms.

        Identical texts share a fingerprint, as do null and empty texts. Rows with a null id are dropped,
        rows are deduplicated by id, and empty input gives empty output.
        """
        extra_cols = F.struct(*(value.alias(name) for name, value in further.items()))
        texts = select_texts(documents).withColumn("further", extra_cols)
        matched = (
            self._matched_in_place(texts)
            if self.size <= MAX_LISTED_TERMS
            else self._matched_by_join(texts)
        )
        known_terms = F.col("known")
        all_terms = F.col("all_terms")
        is_sparse = F.size(known_terms) < _SPARSE_FRACTION * F.size("terms")
        fallback_terms = F.when(is_sparse, F.sort_array("terms")).otherwise(F.array())
        signatures = F.concat(
            F.array(
                F.xxhash64(
                    F.when(F.size(known_terms) > 0, known_terms).otherwise(all_terms)
                )
            ),
            _subset_signatures(known_terms, n_subsets),
            F.transform(_subset_signatures(all_terms, n_subsets), F.bitwise_not),
        )
        return matched.withColumn("all_terms", fallback_terms).select(
            "doc_id",
            F.size(known_terms).cast("long").alias("n_terms"),
            signatures.alias("signatures"),
            "further.*",
        )

    def _hashed(self, term: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(self._seed), term), 1)

    def _matched_in_place(self, texts: DataFrame) -> DataFrame:
        """Return each document's hashed ``terms`` and sorted lexicon terms (``known``) without a shuffle."""
        literals = ", ".join(
            f"{term:d}L" for (term,) in self.terms.select("term").collect()
        )
        is_known = f"term IN ({literals})" if literals else "false"
        terms = texts.withColumn("terms", _extract_terms())
        # Pad empty term arrays with a single null, which is hashed like any other term.
        padded = F.when(F.size("terms") > 0, F.col("terms")).otherwise(
            F.array(F.lit(None))
        )
        terms = terms.withColumn("terms", F.transform(padded, self._hashed))
        known_terms = F.expr(f"sort_array(filter(terms, term -> {is_known})) AS known")
        return terms.select("doc_id", known_terms, "terms", "further")

    def _matched_by_join(self, texts: DataFrame) -> DataFrame:
        """Match terms by joining to a lexicon of any size. Only a document's first term row carries ``further``."""
        terms = texts.select(
            "doc_id",
            "further",
            F.posexplode_outer(_extract_terms()).alias("place", "term"),
        )
        extra_cols = F.expr("if(place > 0, NULL, further) AS further")
        joined = self._looked_up(
            terms.select("doc_id", self._hashed("term").alias("term"), extra_cols)
        )
        aggregated = joined.groupBy("doc_id").agg(
            F.expr(
                "sort_array(collect_list(term) FILTER (WHERE holders IS NOT NULL)) AS known"
            ),
            F.expr("collect_list(term) FILTER (WHERE holders IS NULL) AS others"),
            F.expr("first(further) IGNORE NULLS AS further"),
        )
        return aggregated.select(
            "doc_id", "known", F.concat("known", "others").alias("terms"), "further"
        )

    def _looked_up(self, terms: DataFrame) -> DataFrame:
        """Left-join terms to the lexicon to add their document frequency (``holders``)."""
        if self.size <= MAX_BROADCAST_TERMS:
            return terms.join(F.broadcast(self.terms), "term", "left")
        # The hot keys are terms too common to be in the lexicon, so salt every term.
        n_salts = math.isqrt(
            int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        salted = self.terms.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        return terms.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(n_salts))).join(
            salted, ["term", "salt"], "left"
        )


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal signatures."""
    return F.lower(F.array_join(F.transform(signatures, F.hex), "-"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, over the whole lexicon and the subsets present in either document.

    If both documents have subset signatures over all their terms, those are compared instead.
    """
    use_all_terms = (F.least(F.size(left), F.size(right)) > 1) & (
        F.greatest(F.element_at(left, -1), F.element_at(right, -1)) < 0
    )

    def select_comparable(signatures: Column) -> Column:
        return F.filter(
            signatures, lambda value, i: ((i > 0) & (value < 0)) == use_all_terms
        )

    def subset_ids(signatures: Column) -> Column:
        return F.transform(
            signatures,
            lambda value, i: F.when((i > 0) | use_all_terms, F.shiftright(value, 32)),
        )

    lhs = select_comparable(left)
    rhs = select_comparable(right)
    return F.size(F.array_intersect(lhs, rhs)) / F.size(
        F.array_union(subset_ids(lhs), subset_ids(rhs))
    )
