"""A small seed dataset of labelled URLs, for use until a team has labelled its own.

All URLs are synthetic: topic keywords are inserted into the host or path of reserved domains.
"""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keywords of sites that are usually excluded from training corpora, by topic.
UNWANTED_WORDS = {
    "gambling": "casino poker bets betting slots jackpot roulette lottery bingo wager",
    "adult": "adult porn xxx erotic escort nude camgirl fetish",
    "drugs": "pills viagra cialis steroids noprescription",
    "advertising": "ads adserver banners popunder tracker clickbait affiliate",
    "spam": "spam linkfarm backlinks giveaway payday getrich",
    "piracy": "torrent warez keygen cracked nulled",
    "fraud": "phishing malware counterfeit carding",
}

# Benign words. Some deliberately resemble unwanted keywords to act as hard negatives.
ORDINARY_WORDS = """
news daily journal science research library museum university school history garden recipes kitchen
travel weather sports music health clinic city council forum wiki docs guide manual code software
shop store books photo art design energy water finance online best top world home club network
education better roads downloads threads hills plots current
"""

_SUBDOMAINS = ("", "www.", "m.", "blog.", "cdn.")
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")
_PATH_PREFIXES = ("", "/en", "/es", "/de", "/fr", "/page", "/2024/05")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def generate_seed_labels(spark: SparkSession, rounds: int = 60) -> DataFrame:
    """Generate `url` and `label` rows, with `rounds` positive examples per unwanted keyword.

    Each positive has two negatives from the same template. One replaces the keyword with a benign
    or random word, and the other with a word that shares only its prefix or suffix. This stops the
    model from learning other parts of the URL or blocking a name just because it is unseen.
    """
    rng = random.Random(0)
    benign_words = ORDINARY_WORDS.split()

    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))

    def random_benign_word() -> str:
        return rng.choice([rng.choice(benign_words), random_word()])

    def build_url_template(word: str) -> str:
        # Short keywords are unrecognizable when concatenated without a separator.
        separator = rng.choice(["-", "-", ""]) if len(word) > 4 else "-"
        slug = separator.join(
            rng.choice(
                [["{}"], ["{}", random_benign_word()], [random_benign_word(), "{}"]]
            )
        )
        site = slug
        page = rng.choice([rng.randrange(10_000), rng.choice(benign_words)])
        if rng.random() < 0.3:
            site, page = random_word(), slug
        host = f"{rng.choice(_SUBDOMAINS)}{site}.{rng.choice(_DOMAINS)}"
        return f"https://{host}{rng.choice(_PATH_PREFIXES)}/{page}{rng.choice(_PATH_SUFFIXES)}"

    csv_lines = []
    for word in " ".join(UNWANTED_WORDS.values()).split() * rounds:
        lookalike = rng.choice([word[:3] + random_word(), random_word() + word[-3:]])
        template, variants = build_url_template(word), [
            (1, word),
            (0, random_benign_word()),
            (0, lookalike),
        ]
        csv_lines += [
            f"{template.format(variant)},{label}" for label, variant in variants
        ]
    line_col = F.explode(F.split(F.lit("\n".join(csv_lines)), "\n")).alias("line")
    lines_df = spark.range(1, numPartitions=1).select(line_col)
    return lines_df.select(
        F.from_csv("line", "url string, label int").alias("row")
    ).select("row.*")
