"""Identify languages by combining text likelihoods, markup declarations and host-level priors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel
from casemart.llm.urls import extract_site
from casemart.operators.lookup import lookup_join, lookup_join_all
from casemart.runtime import materialize

# Country-code TLDs where most pages are in a single language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

# Prior probability that a declared language or country-code TLD is correct, before any evidence from the corpus.
_TRUST = 0.8

# The domain is a host's last two labels, or three under a second-level domain such as co.uk. The suffix is its TLD.
_DOMAIN_PATTERN = (
    r"([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}\z))?(?:\.[^.]*)?)\z"
)
_SUFFIX_PATTERN = r"\.([^.]*)\z"

_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
_DECLARATION_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
]

_HOST = "_language_host"
_DECLARED = "_language_declared"
_TEXT = "_language_text"
_SALT = "_language_salt"
_HOST_VOTES = "_language_host_votes"
_DOMAIN_PRIOR = "_language_domain_prior"
_MARKUP_ODDS = "_language_markup_odds"
_PRIOR_COLUMN = "_language_prior"


def identify_page_languages(
    pages: DataFrame, model: LanguageModel, **options: float
) -> DataFrame:
    """Run :func:`identify_languages` on the visible text and declared language of ``html`` and the host of ``url``."""
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    host = F.regexp_replace(extract_site(F.col("url")), r":\d*\z", "")
    text = F.regexp_replace("html", _MARKUP_PATTERN, " ")
    return identify_languages(
        pages, model, text, host, F.lower(F.coalesce(*declarations)), **options
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text: Column,
    host: Column,
    declared: Column | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Add each row's most probable ``language``, its ``confidence`` and an ``accepted`` flag.

    The posterior is proportional to P(language | host) * P(declared | language) * P(text | language). The first two
    factors are estimated from all rows, using each row's text likelihoods as soft votes. The host prior comes from the
    votes of the host's other rows and is smoothed hierarchically: towards the rest of the domain, then the rest of the
    TLD, then the whole corpus and the language of the TLD's country. Each parent level has the weight of ``smoothing``
    rows. As a result, the text likelihood dominates for long texts, and the other signals dominate for short ones.

    A row is accepted if its text contains letters and is assigned a language known to ``model`` with at least
    ``min_confidence``. Null or empty text is still assigned a language from the other signals. Rows without a host are
    treated as one host, a missing declaration has no effect, ties go to the first language, and duplicate rows each
    vote. All rows and columns are preserved, except that the three output columns overwrite any of the same name.
    """
    raw_keys = {_HOST: host, _DECLARED: F.lit(None) if declared is None else declared}
    keys = {
        name: F.coalesce(value.cast("string"), F.lit(""))
        for name, value in raw_keys.items()
    }
    scored = df.drop(_HOST_VOTES, _DOMAIN_PRIOR, _MARKUP_ODDS).withColumns(
        keys | {_TEXT: model.likelihoods(text)}
    )

    vote_ops = _LanguageVoteOps(model.languages, smoothing)
    uniform_likelihoods = F.array_repeat(F.lit(1.0), len(model.languages))
    votes = materialize(vote_ops.total(scored, _TEXT, [_HOST, _DECLARED], "votes"))
    lookups = [(materialize(vote_ops.host_priors(votes)), [_HOST])]
    if declared is None:
        scored = scored.withColumn(_MARKUP_ODDS, uniform_likelihoods)
    else:
        lookups.append((materialize(vote_ops.markup_odds(votes)), [_DECLARED]))
    salt_columns = [
        df[i]
        for i, (_, dtype) in enumerate(df.dtypes)
        if dtype in ("bigint", "int", "string")
    ]
    enriched = lookup_join_all(
        scored.withColumn(_SALT, F.xxhash64(F.lit(0), *salt_columns)),
        lookups,
        "left",
        _SALT,
    )

    enriched = enriched.withColumn(
        _PRIOR_COLUMN, vote_ops.smoothed(_HOST_VOTES, _TEXT, F.col(_DOMAIN_PRIOR))
    )
    likelihoods = F.coalesce(_TEXT, uniform_likelihoods)
    with_posterior = enriched.withColumn(
        _PRIOR_COLUMN,
        _multiply_arrays(
            _multiply_arrays(F.col(_PRIOR_COLUMN), F.col(_MARKUP_ODDS)), likelihoods
        ),
    )
    max_score = F.array_max(_PRIOR_COLUMN)
    predictions = with_posterior.withColumns(
        {
            "language": F.element_at(
                F.lit(model.languages),
                F.array_position(_PRIOR_COLUMN, max_score).cast("int"),
            ),
            "confidence": F.round(max_score / _sum_array(F.col(_PRIOR_COLUMN)), 6),
        }
    )
    # Use least() instead of AND: a downstream filter would split an AND, push part down and score each text twice.
    accepted = F.least(
        F.col(_TEXT).isNotNull(),
        F.col("language") != UNKNOWN_LANGUAGE,
        F.col("confidence") >= min_confidence,
    )
    temp_columns = [
        _HOST,
        _DECLARED,
        _TEXT,
        _SALT,
        _HOST_VOTES,
        _DOMAIN_PRIOR,
        _MARKUP_ODDS,
        _PRIOR_COLUMN,
    ]
    return predictions.withColumn("accepted", accepted).drop(*temp_columns)


class _LanguageVoteOps:
    """Aggregates and smooths vote arrays, which hold one value per language."""

    def __init__(self, languages: list[str], smoothing: float):
        self.languages = languages
        self.smoothing = smoothing

    def total(
        self, df: DataFrame, votes_column: str, keys: list[str], output_column: str
    ) -> DataFrame:
        sums = (
            F.coalesce(F.sum(F.col(votes_column)[i]), F.lit(0.0))
            for i in range(len(self.languages))
        )
        return df.groupBy(*keys).agg(F.array(*sums).alias(output_column))

    def smoothed(
        self, votes_column: str, own_votes_column: str, parent_prior: Column
    ) -> Column:
        """Return the leave-one-out distribution of ``votes_column``, smoothed towards ``parent_prior``.

        ``own_votes_column`` is subtracted because those votes are already counted at the level below.
        """
        own_votes = F.coalesce(
            own_votes_column, F.array_repeat(F.lit(0.0), len(self.languages))
        )
        other_votes = F.zip_with(
            votes_column,
            own_votes,
            lambda total, own: F.greatest(total - own, F.lit(0.0)),
        )
        counts = F.zip_with(
            other_votes, parent_prior, lambda count, prob: count + self.smoothing * prob
        )
        return _multiply_arrays(
            counts,
            F.array_repeat(
                1 / (_sum_array(other_votes) + self.smoothing), len(self.languages)
            ),
        )

    def host_priors(self, votes: DataFrame) -> DataFrame:
        """Return each host's vote totals and the prior estimated from the rest of its domain and TLD."""
        hosts = self.total(votes, "votes", [_HOST], _HOST_VOTES).withColumns(
            {
                "domain": F.regexp_extract(_HOST, _DOMAIN_PATTERN, 1),
                "suffix": F.regexp_extract(_HOST, _SUFFIX_PATTERN, 1),
            }
        )
        domains = self.total(hosts, _HOST_VOTES, ["suffix", "domain"], "domain_votes")
        suffixes = materialize(
            self.total(domains, "domain_votes", ["suffix"], "suffix_votes")
        )

        corpus_votes = self.total(suffixes, "suffix_votes", [], "votes").first().votes
        corpus_prior = [
            (count + 1) / (sum(corpus_votes) + len(corpus_votes))
            for count in corpus_votes
        ]
        country_prior = F.lit(corpus_prior)
        for language in sorted(COUNTRY_SUFFIXES.keys() & self.languages):
            boosted_prior = [
                (1 - _TRUST) * prob + _TRUST * (candidate == language)
                for candidate, prob in zip(self.languages, corpus_prior)
            ]
            matches_country = F.col("suffix").isin(COUNTRY_SUFFIXES[language])
            country_prior = F.when(matches_country, F.lit(boosted_prior)).otherwise(
                country_prior
            )

        suffix_prior = self.smoothed(
            "suffix_votes", "domain_votes", country_prior
        ).alias("suffix_prior")
        domains = lookup_join(domains, suffixes, ["suffix"], spread_by="domain")
        domains = materialize(domains.select("domain", "domain_votes", suffix_prior))
        domain_prior = self.smoothed(
            "domain_votes", _HOST_VOTES, F.col("suffix_prior")
        ).alias(_DOMAIN_PRIOR)
        return lookup_join(hosts, domains, ["domain"], spread_by=_HOST).select(
            _HOST, _HOST_VOTES, domain_prior
        )

    def markup_odds(self, votes: DataFrame) -> DataFrame:
        """Estimate P(declared | language). Declarations that page templates misuse end up carrying little weight."""
        declarations = self.total(votes, "votes", [_DECLARED], "votes")
        declared_totals = (
            self.total(
                declarations.filter(F.col(_DECLARED) != ""), "votes", [], "votes"
            )
            .first()
            .votes
        )
        likelihoods = []
        for i, (language, total) in enumerate(
            zip(self.languages, declared_totals, strict=True)
        ):
            prior = F.when(F.col(_DECLARED) == language, _TRUST).otherwise(
                (1 - _TRUST) / len(self.languages)
            )
            estimate = (F.col("votes")[i] + self.smoothing * prior) / (
                total + self.smoothing
            )
            likelihoods.append(F.when(F.col(_DECLARED) == "", 1.0).otherwise(estimate))
        return declarations.select(_DECLARED, F.array(*likelihoods).alias(_MARKUP_ODDS))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
