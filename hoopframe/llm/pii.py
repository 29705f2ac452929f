"""Personal data replaced by surrogates, with Spark expressions only.

Detected entities (e-mail and IP addresses, phone, card and account numbers,
access tokens, titled names) receive stand-ins of the same type and format: digits
stay digits, letters keep their case and script, separators stay in place, and a
name keeps its title, gender and script.  Given and family names have surrogates of
their own, and a document that names someone with a title has the same names replaced
where they stand without one.  Surrogates come from a keyed hash of the
entity without its separators and case, so every mention of it in the corpus gets
the same one.  All entities are then compared: where two would share a surrogate,
or one equals a real entity, a new one is drawn until all are distinct.

Only documents that hold an entity are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.quality_rules import STOP_WORDS
from hoopframe.llm.tables import own_underscore_columns

MALE_TITLES = "Mr Herr Monsieur Sr Señor господин".split()
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Sra Señora госпожа".split()
_TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True))
# Given names by script and gender; family names are put together from syllables.
GIVEN_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Oscar".split(),
    ("latin", "female"): "Anna Bella Clara Diana Emma Flora Helen Iris Julia Laura Maria Nora".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Денис Иван Кирилл Лев Максим Олег Павел".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Лидия Мария Нина Ольга Юлия".split(),
    ("greek", "male"): "Ανδρέας Γιώργος Δημήτρης Ηλίας Κώστας Μιχάλης Νίκος Πέτρος Σπύρος".split(),
    ("greek", "female"): "Άννα Ελένη Ειρήνη Ζωή Κατερίνα Μαρία Νίκη Σοφία Χριστίνα".split(),
}
SYLLABLES = {
    "latin": "ba be bo da den do fa fer go ha hol ka ker la len lo ma mar mo na nor pe ra ren ro sa "
             "sen ta ter to va ver".split(),
    "greek": "βα βε γα γο δα δο ζα κα κε κο λα λε λο μα με μο να νε νο πα πε πο ρα ρο σα σε το τα".split(),
    "cyrillic": "ба бе во га де до жа ка ке ко ла ле ло ма ме мо на не но па ре ро са се то ва".split(),
}
DIGITS, LATIN = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Letters of the other scripts by the name of their character class.
OTHER_LETTERS = {"IsCyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "IsGreek": "αβγδεζηθικλμνξοπρστυφχψω"}
# Draws of a number in its own format before it gets longer.
SAME_LENGTH_DRAWS = 2
# Countries by the length of their account numbers, which may hold letters anywhere
# behind the check digits; the length tells where a number ends before other capitals.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(countries.split())})\d{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![\p{{L}}\p{{N}}])"
                 for length, countries in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Detector:
    """``fixed`` matches what a surrogate takes over from its entity."""
    kind: str
    pattern: str
    fixed: str = r"^$"


# Patterns start where no letter or digit stands before.
DETECTORS = (
    Detector("email", r"[\p{L}\p{N}._+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
             fixed=r"\.\p{L}+$"),
    Detector("token", r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])"),
    Detector("access_key", r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,})"
             r"(?![\p{L}\p{N}])", fixed=r"^(?:AKIA|gh[pousr]_|sk-)"),
    Detector("ip", r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)"),
    Detector("phone", r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\p{L}\p{N}])",
             fixed=r"^\+\d"),
    Detector("iban", rf"(?:{_IBAN}|[A-Z]{{2}}\d{{2}} ?(?:[A-Z]{{4}}|\d{{4}})(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?)"
             r"(?![\p{L}\p{N}])",
             fixed=r"^[A-Z]{2}"),
    Detector("number", r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{3}-\d{2}-\d{4})"
             r"(?![\p{L}\p{N}])"),
)
TITLED_NAME = rf"(?:{_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
NAME_KINDS = ("family", "male", "female")
START = r"(?<![\p{L}\p{N}])(?:"
UNNAMED_ENTITY = START + "|".join(d.pattern for d in DETECTORS)
ANY_ENTITY = f"{UNNAMED_ENTITY}|{TITLED_NAME})"
# Names that are also function words are names only behind a title.
FUNCTION_WORDS = sorted({w.capitalize() for words in STOP_WORDS.values() for w in words.split()})
BEHIND_TITLE = rf"(?<=(?:{_TITLES})\.? (?:\p{{Lu}}\p{{Ll}}{{1,40}} )?\p{{Lu}}\p{{Ll}}{{1,40}})"


def holds_entity(text: Column) -> Column:
    """Whether a text holds an entity.  Only texts with a digit, an at sign or a
    title are searched in full."""
    hints = [text.rlike("[0-9@]"), *[text.contains(t) for t in MALE_TITLES + FEMALE_TITLES]]
    return F.when(reduce(lambda a, b: a | b, hints), text.rlike(ANY_ENTITY)).otherwise(False)


def _by_kind(values: dict[str, Column], default: Column | None = None) -> Column:
    kind = F.col("kind")
    chosen = reduce(lambda when, item: when.when(kind == item[0], item[1]),
                    list(values.items())[1:], F.when(kind == next(iter(values)), next(iter(values.values()))))
    return chosen.otherwise(default) if default is not None else chosen


def kind_of(entity: Column) -> Column:
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{d.pattern})$"), F.lit(d.kind)) for d in DETECTORS])


def _names(titled: Column) -> dict[str, Column]:
    """Family names, male and female given names among titled names."""
    def given(titles: list[str]) -> Column:
        named = F.filter(titled, lambda name: (F.size(F.split(name, " ")) == 3)
                         & F.regexp_replace(F.split(name, " ")[0], r"\.", "").isin(titles))
        return F.array_distinct(F.transform(named, lambda name: F.split(name, " ")[1]))

    family = F.array_distinct(F.transform(titled, lambda name: F.element_at(F.split(name, " "), -1)))
    return dict(zip(NAME_KINDS, (family, given(MALE_TITLES), given(FEMALE_TITLES))))


def _name_pattern(names: Column) -> Column:
    """Pattern for a document's names, in capitals too; empty without names."""
    def any_of(words: Column, where: str) -> Column:
        return F.when(F.size(words) > 0, F.concat(
            F.lit("|(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])" + where))).otherwise("")

    plain = F.filter(names, lambda w: ~w.isin(FUNCTION_WORDS))
    return F.concat(any_of(F.concat(plain, F.transform(plain, F.upper)), ""),
                    any_of(F.filter(names, lambda w: w.isin(FUNCTION_WORDS)), BEHIND_TITLE))


def identity(entity: Column) -> Column:
    """An entity without case, and numbers without separators: what its mentions
    have in common."""
    plain = F.lower(entity)
    compact = F.regexp_replace(plain, r"[ ().-]", "")
    return _by_kind({"phone": compact, "number": compact, "iban": compact}, plain)


def _number(seed: Column, place: Column | int) -> Column:
    """The ``place``-th pseudo-random number that follows from ``seed``."""
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(1 << 40))


def _pick(choices: str | list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), (number % len(choices)).cast("int"))


def _disguised(text: Column, seed: Column, hexadecimal: Column) -> Column:
    """``text`` with each digit and letter replaced by one of its own sort."""
    def replaced(char: Column, i: Column) -> Column:
        number = _number(seed, i)
        own = (F.when(hexadecimal & char.rlike("[0-9a-f]"), _pick(DIGITS + "abcdef", number))
               .when(char.rlike("[0-9]"), _pick(DIGITS, number)))
        for script, letters in OTHER_LETTERS.items():
            own = own.when(char.rlike(rf"\p{{{script}}}"), _pick(letters, number))
        return own.when(char.rlike(r"\p{L}"), _pick(LATIN, number)).otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), replaced), "")


def surrogate(key: str) -> Column:
    """Surrogate identity for columns ``kind, identity, attempt``.  Later attempts
    are longer, so they never run out; only IP addresses, which cannot be, stay as long."""
    entity, attempt = F.col("identity"), F.col("attempt")
    seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", entity, attempt.cast("string")), 256)
    fixed = _by_kind({d.kind: F.regexp_extract(entity, f"(?i){d.fixed}", 0) for d in DETECTORS},
                     F.lit(""))
    leading = F.col("kind") != "email"
    free = F.when(leading, F.substring(entity, F.length(fixed) + 1, F.length(entity))).otherwise(
        F.substring(entity, F.lit(1), F.length(entity) - F.length(fixed)))
    more = F.when(leading & (attempt > SAME_LENGTH_DRAWS), F.repeat(F.lit("0"), attempt - SAME_LENGTH_DRAWS))
    spelled = _disguised(F.concat(free, F.coalesce(more, F.lit(""))), seed, F.col("kind") == "token")
    octets = F.concat_ws(".", (_number(seed, 0) % 223 + 1).cast("string"),
                         *[(_number(seed, i) % 256).cast("string") for i in (1, 2, 3)])
    script = (F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic")
              .when(entity.rlike(r"\p{IsGreek}"), "greek").otherwise("latin"))
    given = reduce(lambda when, item: when.when((script == item[0][0]) & (F.col("kind") == item[0][1]),
                                                F.lower(_pick(item[1], _number(seed, 0)))),
                   GIVEN_NAMES.items(), F.when(F.lit(False), F.lit("")))

    def syllables(count: Column) -> Column:
        def joined(choices: list[str]) -> Column:
            return F.array_join(F.transform(F.sequence(F.lit(1), count),
                                            lambda i: _pick(choices, _number(seed, i))), "")
        return reduce(lambda when, name: when.when(script == name, joined(SYLLABLES[name])),
                      SYLLABLES, F.when(count < 1, ""))

    given = F.concat(given, syllables(2 * attempt))
    longer = F.substring(F.translate(seed, DIGITS, LATIN[:10]), F.lit(1), attempt)
    return _by_kind({"ip": octets, "family": syllables(attempt + 4), "male": given, "female": given,
                     "email": F.concat(longer, spelled, fixed)}, F.concat(fixed, spelled))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, surrogate`` for the distinct ``kind, identity`` of
    ``entities``; no surrogate is given twice or equals an identity."""
    drawn = (entities.select("kind", "identity").distinct().withColumn("attempt", F.lit(0))
             .withColumn("surrogate", surrogate(key)).checkpoint())
    while True:
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("owner"))
        real = drawn.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        judged = (drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                  .withColumn("clash", (F.col("identity") != F.col("owner")) | F.col("real").isNotNull()))
        if judged.where("clash").isEmpty():
            return drawn.drop("attempt")
        drawn = (judged.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))
                 .withColumn("surrogate", F.when(F.col("clash"), surrogate(key))
                             .otherwise(F.col("surrogate")))
                 .select("kind", "identity", "attempt", "surrogate").checkpoint())


def _as_written(entity: Column, replacement: Column) -> Column:
    """The surrogate with the separators and capitals of this mention."""
    separators = r"[ ().-]"

    def placed(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), separators, ""))
        return F.when(char.rlike(separators), char).otherwise(
            F.substring(replacement, before + 1, F.lit(1)))

    length = F.length(F.regexp_replace(entity, separators, ""))
    spaced = F.concat(F.array_join(F.transform(F.split(entity, ""), placed), ""),
                      F.substring(replacement, length + 1, F.length(replacement)))
    text = _by_kind({"phone": spaced, "number": spaced, "iban": spaced}, replacement)
    return (F.when(entity == F.upper(entity), F.upper(text))
            .when(F.col("kind").isin(*NAME_KINDS), F.initcap(text))
            .when((F.col("kind") == "email") & entity.rlike(r"^\p{Lu}"),
                  F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, F.lit(2), F.length(text))))
            .otherwise(text))


@own_underscore_columns
def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced.

    Rows without an entity, null and empty texts included, come back unchanged,
    as do all other columns.  A name is known by a title before it somewhere in the
    document; there every mention of it counts, so an equal word with a capital is
    replaced as well, except for function words.  The same ``key`` gives the same surrogates unless a
    clash with new entities forces another draw; keep it secret, since it allows
    guesses to be tested.
    """
    columns = docs.columns
    text = F.coalesce("text", F.lit(""))
    clean = docs.where(~holds_entity(text))
    pattern = F.concat(F.lit(UNNAMED_ENTITY), "_names", F.lit(")"))
    found = (docs.where(holds_entity(text))
             .withColumn("_titled", F.regexp_extract_all(
                 "text", F.lit(f"{START}{TITLED_NAME})"), F.lit(0)))
             .withColumns({f"_{kind}": names for kind, names in _names(F.col("_titled")).items()})
             .withColumn("_names", _name_pattern(F.array_distinct(F.concat("_family", "_male", "_female"))))
             .withColumn("_found", F.regexp_extract_all("text", pattern, F.lit(0)))
             .withColumn("_key", F.sha2(F.to_json(F.array("_found", "_family", "_male", "_female")), 256)))
    word = F.initcap("entity")
    mentions = (found.select("_key", "_family", "_male", "_female",
                             F.posexplode("_found").alias("place", "entity"))
                .withColumn("kind", F.coalesce(
                    *[F.when(F.array_contains(f"_{kind}", word), F.lit(kind)) for kind in NAME_KINDS],
                    kind_of(F.col("entity"))))
                .select("_key", "place", "entity", "kind").distinct()
                .withColumn("identity", identity(F.col("entity"))).checkpoint())
    written = (mentions.join(assign_surrogates(mentions, key), ["kind", "identity"])
               .withColumn("written", _as_written(F.col("entity"), F.col("surrogate")))
               .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("place", "written")))
                                    .alias("_written")))
    between = F.split("text", pattern, -1)
    joined = F.array_join(F.zip_with(between, F.col("_written.written"), lambda before, entity:
                                     F.concat(before, F.coalesce(entity, F.lit("")))), "")
    replaced = found.join(written, "_key").withColumn("text", joined).select(*columns)
    return clean.unionByName(replaced)
