"""Quality rules: a table of thresholds compiled into Spark projections.

Every measure is an expression over one document's words and lines, so the
whole stage is a scan: no shuffle and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.tables import own_underscore_columns

# Frequent function words of languages written in Latin letters.
STOP_WORDS = {
    "af": "die van en in is het dat nie wat vir met op te om hy sy ek was aan ook",
    "az": "və bir bu da də ilə üçün o ki olan isə daha çox kimi sonra var",
    "ca": "de la i el que a en els les un una per amb del no és al es com més",
    "cs": "a v se na je že o s z do i to k ve pro za by ale si po jako od jsou",
    "cy": "y yn a i o ar yr mae wedi ei gan am oedd bod er hefyd",
    "da": "og i at det en den til er som på de med han af for ikke der var et har",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he are this",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "et": "ja on ei et see ta oli kui ka mis oma ning aga või siis selle",
    "eu": "eta da ez bat du zen dira ere izan baina hau egin dute",
    "fi": "ja on ei se että hän oli joka mutta ovat kun niin myös sen tai kuin ole",
    "fr": "de la le et les des en un du une que est pour qui dans a par sur au pas",
    "ga": "an na a ar agus is i go le do bhí sé ag as tá ní",
    "hr": "i je u se na da su za od s a koji ne o kao to bi iz što ili",
    "hu": "a az és hogy nem is egy meg ez volt van de csak már mint el",
    "id": "yang dan di itu dengan untuk tidak ini dari dalam akan pada juga ke ada oleh",
    "is": "og að í á er sem það til við um með var en ekki hann fyrir af",
    "it": "di e il la che in un a per è una sono con non del si da le dei al",
    "lt": "ir yra kad į su tai iš o kaip bet buvo jis ne už nuo apie",
    "lv": "un ir ka no ar uz tas par bija kas arī viņš lai bet kā",
    "nl": "de het een van en in is dat op te zijn met voor niet aan er om ook als bij",
    "no": "og i det er på som en til å av for at med de den ikke har han var et",
    "pl": "i w na z się nie do to że jest o a jak po od za przez ale co dla są",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais",
    "ro": "de și în a la cu pe care nu o un din este să mai pentru că au",
    "sk": "a v sa na je že o s z do to k vo pre za by ale si po ako od sú",
    "sl": "in je v se na da so za ki z ne pa s o kot bi tudi od po",
    "so": "oo ka ku iyo waa la ay in u ah uu soo waxaa",
    "sq": "të e në dhe një i për me që nga është së më nuk si ka",
    "sv": "och i att det som en på är av för med den till inte har de om ett han var",
    "sw": "ya na wa kwa ni katika la za cha kuwa hii huo yake lakini pia",
    "tl": "ang ng sa na mga at ay si ni para hindi ito siya kung may",
    "tr": "ve bir bu da de için ile çok ne o gibi daha olarak ama var kadar sonra",
    "uz": "va bu bilan uchun bir ham edi deb bo'lgan o'z esa",
    "vi": "và của là có không được một cho người trong các đã với những này khi để",
}
OTHER_LETTER = r"[\p{L}&&\P{IsLatin}]"
# Scripts written without spaces: a clause there is one run of characters.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}"
            r"\p{IsMyanmar}\p{IsTibetan}]")
WHITE_SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """Keep documents whose ``measure`` lies between ``least`` and ``most``, and
    those for which the measure named ``where`` is false."""
    measure: str
    least: float | None = None
    most: float | None = None
    where: str | None = None

    def holds(self) -> Column:
        value = F.col(self.measure)
        bounds = ([value >= self.least] if self.least is not None else []) + (
            [value <= self.most] if self.most is not None else [])
        within = reduce(lambda a, b: a & b, bounds)
        return within if self.where is None else ~F.col(self.where) | within


BASE_RULES = (
    Rule("n_words", least=20),
    Rule("repeat_word_percent", most=30),
)
# The same for texts of any script.
ANY_SCRIPT_BASE_RULES = (
    Rule("n_units", least=20),
    Rule("repeat_word_percent", most=30),
)
RULES = (
    Rule("mean_word_chars", least=2, most=15, where="spaced"),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02, where="stop_words_fit"),
    Rule("dup_line_ratio", most=0.5),
)
MEASURES = ("n_words", "n_units", "spaced", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
            "n_repeat_words", "repeat_word_percent", "mean_word_chars", "symbol_ratio",
            "stop_word_ratio", "stop_words_fit", "dup_line_ratio", "base_failed", "kept")


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of eight words that occur
    twice or more in the document.

    Windows are compared by 64-bit hashes.  Positions are sorted by hash only
    in documents that hold a repeated window at all.
    """
    def doubled(grams: str, words: int) -> Column:
        """Hashes of runs of ``2 * words`` words from those of ``words`` words."""
        return F.zip_with(grams, F.slice(grams, words + 1, F.size(grams)),
                          lambda left, right: F.xxhash64(left, right))

    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter("_by_hash", lambda w, k: (w["h"] == F.get("_by_hash", k - 1)["h"])
                        | (w["h"] == F.get("_by_hash", k + 1)["h"]))
    covered = F.transform("_starts", lambda start, k: F.least(
        F.coalesce(F.get("_starts", k + 1) - start, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    none = F.array().cast("array<int>")
    return (docs.withColumn("_pairs", doubled("_words", 1))
            .withColumn("_fours", doubled("_pairs", 2))
            .withColumn("_windows", F.when(
                F.size("_words") >= WINDOW_WORDS,
                F.slice(doubled("_fours", 4), 1, F.size("_words") - WINDOW_WORDS + 1)))
            .withColumn("_by_hash", F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"), by_hash))
            .withColumn("_starts", F.when(F.col("_by_hash").isNotNull(), F.sort_array(
                F.transform(repeated, lambda w: w["i"]))).otherwise(none))
            .withColumn("n_repeat_words", F.aggregate(
                covered, F.lit(0).cast("bigint"), lambda total, n: total + n))
            .drop("_pairs", "_fours", "_windows", "_by_hash", "_starts"))


def _mostly_latin(text: Column) -> Column:
    """Whether at least half of a text's letters are Latin; true without letters."""
    def letters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    return F.when(text.rlike(OTHER_LETTER), letters(r"\p{IsLatin}") >= letters(OTHER_LETTER)
                  ).otherwise(True)


@own_underscore_columns
def measure_quality(docs: DataFrame, stop_words: dict[str, str] = STOP_WORDS) -> DataFrame:
    """``docs`` with the counts and ratios that the rules refer to.

    Words are runs of characters other than ASCII white space; a null text has
    none, and every ratio of a text without words is zero.  ``n_units`` also counts each
    character of a script without spaces, and symbols are judged by it; ``spaced`` is false
    if these are most of the text, as its words then have no meaningful length.  Stop words are listed
    for languages in Latin letters, so they say nothing about a text in another
    script; ``stop_words_fit`` is false there.  Columns that already carry a
    measure's name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    stops = sorted({w for words in stop_words.values() for w in words.split()})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("_words", F.array_remove(F.split(text, WHITE_SPACE + "+"), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("n_units", F.col("n_words") + F.when(
            F.octet_length(text) > F.length(text), F.regexp_count(text, F.lit(UNSPACED))).otherwise(0))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
        .withColumn("spaced", 2 * (F.col("n_units") - F.col("n_words")) <= F.col("word_chars"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"))
        .withColumn("n_lines", F.size("_lines").cast("bigint"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn("stop_words_fit", _mostly_latin(text))
        .withColumn("n_stop_words", F.size(F.filter(
            "_words", lambda w: w.isin(stops))).cast("bigint")))

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return (_repeated_windows(measured).drop("_words", "_lines")
            .withColumn("repeat_word_percent", 100 * ratio("n_repeat_words", "n_words"))
            .withColumn("mean_word_chars", ratio("word_chars", "n_words"))
            .withColumn("symbol_ratio", ratio("n_symbols", "n_units"))
            .withColumn("stop_word_ratio", ratio("n_stop_words", "n_words"))
            .withColumn("dup_line_ratio", ratio("n_dup_lines", "n_lines")))


def apply_rules(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with all measures, ``base_failed`` (a base rule is broken) and
    ``kept`` (every rule holds)."""
    def all_hold(table: tuple[Rule, ...]) -> Column:
        return reduce(lambda a, b: a & b, [rule.holds() for rule in table], F.lit(True))

    judged = (measure_quality(docs).withColumn("base_failed", ~all_hold(base))
              .withColumn("kept", ~F.col("base_failed") & all_hold(rules)))
    # Spark moves a filter on the verdict below these projections and repeats their
    # expressions there, many times over; it does not do so through a generated row.
    given = [c for c in docs.columns if c not in MEASURES]
    return judged.select(*given, F.inline(F.array(F.struct(*MEASURES))))
