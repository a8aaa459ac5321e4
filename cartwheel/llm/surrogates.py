"""Personal data replaced by surrogates of the same type, script and format.

All work uses built-in DataFrame functions.  Each different entity of the corpus
gets one surrogate from a keyed hash, so that equal entities stay equal
everywhere.  Surrogates are checked against each other and against the real
entities; those that collide are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import start, written

_WORD = "\\p{L}\\p{N}"
# Titles that show a person's gender before a capitalised name.
_MALE = "Mr|Mister|Herr|Herrn|Monsieur|Señor|Sr\\.|г-н|господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra\\.|г-жа|госпожа"
_NAME_WORD = "\\p{Lu}\\p{Ll}[\\p{L}'-]*"
# What counts as an entity, in order of preference.
PATTERNS = {
    "email": f"(?<![{_WORD}._%+-])[{_WORD}._%+-]++@[{_WORD}-]++(?:\\.[{_WORD}-]++)+",
    "secret": f"(?<![{_WORD}])(?:(?=[a-fA-F]*[0-9])[0-9a-fA-F]{{32,}}+|(?:sk-|ghp_|AKIA|xox[bp]-)[0-9A-Za-z_-]{{16,}}+)(?![{_WORD}])",
    "iban": f"(?<![{_WORD}])[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{3,7}}(?: ?[0-9A-Z]{{1,3}})?(?![{_WORD}])",
    "card": f"(?<![{_WORD}])(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}})(?![{_WORD}])",
    "ip": f"(?<![{_WORD}.])(?:[0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}(?![{_WORD}])(?!\\.[0-9])",
    "phone": (f"(?<![{_WORD}])(?:\\+[0-9]{{1,3}}[ .-]?(?:\\([0-9]{{1,4}}\\)[ .-]?)?[0-9]{{2,4}}(?:[ .-]?[0-9]{{2,4}}){{1,4}}"
              f"|\\([0-9]{{3}}\\) ?[0-9]{{3}}[ .-][0-9]{{4}}|[0-9]{{3}}[.-][0-9]{{3}}[.-][0-9]{{4}})(?![{_WORD}])"),
    "ssn": f"(?<![{_WORD}-])[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}(?![{_WORD}-])",
    "name": f"(?<![{_WORD}])(?:{_MALE}|{_FEMALE})\\.? {_NAME_WORD}(?: {_NAME_WORD})?",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Every entity has a digit, an @ or one of these beginnings; this test is much cheaper than the patterns.
_HINT = f"[0-9@]|sk-|ghp_|AKIA|xox[bp]-|(?:{_MALE}|{_FEMALE})\\.? \\p{{Lu}}"
# Given names by script and gender; surnames are built from syllables of the same script.
_GIVEN = {
    ("latin", "m"): ["Adam", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Marco", "Oscar", "Paul", "Simon"],
    ("latin", "f"): ["Alma", "Clara", "Diana", "Elena", "Flora", "Greta", "Ida", "Julia", "Laura", "Marta", "Nora", "Vera"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Олег"],
    ("cyrillic", "f"): ["Алла", "Вера", "Дарья", "Елена", "Зоя", "Ирина", "Лидия", "Мария", "Нина", "Ольга"],
}
_SYLLABLES = {"latin": "ba do fe gi ka lo mi nu pa ro sa ti ve wo ya zu", "cyrillic": "ба до фе ги ка ло ми ну па ро са ти ве жо ря зу"}
# Draws before the space of surrogates of some type counts as used up.
_MOST_DRAWS = 40


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace the entities in each text; add n_replaced, the number of places that changed.

    ``key`` decides the surrogates: the same key and corpus give the same ones.  Texts
    without entities, and NULL and empty texts, stay as they are.  Other columns stay, but
    an existing n_replaced is replaced.  Phone and card numbers, IBANs and secrets
    keep their length and punctuation; e-mail addresses move to a reserved domain.
    """
    start(docs.sparkSession)
    docs = docs.drop("n_replaced")
    found = F.coalesce(F.col(text_column).rlike(_HINT) & F.col(text_column).rlike(_ANY), F.lit(False))
    clean = docs.where(~found).withColumn("n_replaced", F.lit(0).cast("long"))
    marked = docs.where(found).withColumn("_text_key", F.sha2(F.col(text_column), 256))
    mentions = written(_mentions(marked, text_column), "mentions")
    mapped = mentions.join(surrogate_table(mentions.select("kind", "entity").distinct(), key), ["kind", "entity"])
    inserts = (mapped.withColumn("new", _rendered())
               .groupBy("_text_key").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("_new")))
    kept_parts = F.split(F.col(text_column), _ANY, -1)
    text = F.array_join(F.zip_with(kept_parts, F.col("_new.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = (marked.join(inserts, "_text_key").withColumn(text_column, text)
               .withColumn("n_replaced", F.size("_new").cast("long")))
    return clean.unionByName(changed.select(clean.columns))


def _mentions(marked: DataFrame, text_column: str) -> DataFrame:
    """Places of entities once per different text: kind, mention as written, entity as compared."""
    places = marked.select("_text_key", F.posexplode(F.regexp_extract_all(F.col(text_column), F.lit(_ANY), 0)).alias("place", "mention"))
    kind = F.coalesce(*[F.when(F.col("mention").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("card"))
    plain = F.lower(F.regexp_replace("mention", f"[^{_WORD}]", ""))
    gender = F.when(F.col("mention").rlike(f"^(?:{_MALE})"), "m").otherwise("f")
    name = F.regexp_replace("mention", f"^(?:{_MALE}|{_FEMALE})\\.? ", "")
    entity = (F.when(F.col("kind").isin("email", "ip"), F.lower("mention"))
              .when(F.col("kind") == "name", F.concat(gender, F.lit(" "), name)).otherwise(plain))
    return (places.groupBy("_text_key", "place").agg(F.min("mention").alias("mention"))
            .withColumn("kind", kind).withColumn("entity", entity))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate per entity (columns kind, entity): different from all others and from every entity."""
    entities = written(entities, "entities")
    left, wanted, chosen = entities, entities.count(), None
    for draw in range(_MOST_DRAWS):
        drawn = left.withColumn("surrogate", _drawn(key, draw)).groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        real = entities.select("kind", F.col("entity").alias("surrogate"))
        drawn = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if chosen is not None:
            drawn = drawn.join(chosen, ["kind", "surrogate"], "left_anti")
        drawn = written(drawn.select("kind", "entity", "surrogate"), "surrogates")
        chosen = drawn if chosen is None else chosen.unionByName(drawn)
        if chosen.count() == wanted:
            return chosen
        left = entities.join(chosen, ["kind", "entity"], "left_anti")
    raise RuntimeError("there are too many different entities of one kind for surrogates of their format")


def _drawn(key: str, draw: int) -> Column:
    """A surrogate in the form entities are compared in, for the given draw."""
    entity, kind = F.col("entity"), F.col("kind")

    def digest(part: int) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(draw)), F.lit(str(part)), kind, entity), 512)

    hashed = digest(0)
    digits = F.translate(digest(1), "abcdef", "135790")
    letters = F.translate(digest(2), "0123456789abcdef", "abdeghiklmnoprst")
    hex_letters = F.translate(digest(2), "0123456789", "abcdefabcd")
    number = lambda at, size: F.conv(F.substring(hashed, at, 4), 16, 10).cast("int") % size

    def like(text: Column, letters: Column) -> Column:
        # Long texts use the same digest again from its start; their first 128 characters tell them apart.
        pick = lambda stream, i: F.substring(stream, i % 128 + 1, F.lit(1))
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), pick(digits, i))
                                        .when(c.rlike("\\p{L}"), pick(letters, i)).otherwise(c)), "")

    more = F.lit("" if draw < 3 else str(draw))
    email = F.concat(like(F.substring_index(entity, "@", 1), letters), more, F.lit("@mail"), number(1, 10).cast("string"), F.lit(".example.org"))
    ip = F.concat_ws(".", *[(number(1 + 4 * i, 254) + 1).cast("string") for i in range(4)])
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "name", _drawn_name(number, draw))
            .when(kind == "secret", F.when(entity.rlike("^[0-9a-f]+$"), like(entity, hex_letters)).otherwise(like(entity, letters)))
            .when(kind == "iban", F.concat(F.substring(entity, 1, 2), like(F.substring(entity, 3, 99), letters)))
            .otherwise(like(entity, letters)))


def _drawn_name(number, draw: int) -> Column:
    """Gender mark, a given name if the entity has two words, and a surname, in the entity's script."""
    entity = F.col("entity")
    two_words = F.size(F.split(entity, " ")) > 2

    def pick(values: list[str], at: int) -> Column:
        return F.get(F.array(*map(F.lit, values)), number(at, len(values)))

    def name(script: str, gender: str) -> Column:
        surname = F.initcap(F.concat(*[pick(_SYLLABLES[script].split(), 5 + 4 * i) for i in range(4 + draw)]))
        given = F.when(two_words, F.concat(pick(_GIVEN[script, gender], 1), F.lit(" "))).otherwise("")
        return F.concat(F.lit(f"{gender} "), given, surname)

    male, cyrillic = entity.startswith("m "), entity.rlike("\\p{IsCyrillic}")
    return (F.when(male & cyrillic, name("cyrillic", "m")).when(cyrillic, name("cyrillic", "f"))
            .when(male, name("latin", "m")).otherwise(name("latin", "f")))


def _rendered() -> Column:
    """The surrogate as the mention writes it: its punctuation, its case and its title."""
    mention, surrogate = F.col("mention"), F.col("surrogate")
    # Characters of the surrogate take the places of the mention's letters and digits in turn.
    filled = F.aggregate(
        F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda s, c: F.when(c.rlike(f"[{_WORD}]"), F.struct(
            F.concat(s["text"], F.when(c.rlike("\\p{Lu}"), F.upper(F.substring(surrogate, s["at"], F.lit(1))))
                     .otherwise(F.substring(surrogate, s["at"], F.lit(1)))).alias("text"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))), lambda s: s["text"])
    title = F.regexp_extract(mention, f"^(?:{_MALE}|{_FEMALE})\\.? ", 0)
    loud = (F.upper(mention) == mention) & mention.rlike("\\p{L}")
    return (F.when(F.col("kind") == "name", F.concat(title, F.substring(surrogate, 3, 999)))
            .when(F.col("kind") == "email", F.when(loud, F.upper(surrogate)).otherwise(surrogate))
            .when(F.col("kind") == "ip", surrogate).otherwise(filled))
