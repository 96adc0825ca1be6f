"""Replace personal data by surrogates: stand-ins of the same kind and form.

The same entity gets the same surrogate everywhere, different entities get different ones, and
no surrogate is an entity that the texts hold, except where the texts hold so many numbers of one
form that too few others are left: these are permuted among all numbers of that form, real ones
included.  Surrogates are drawn with a secret key, so nobody without it can tell what they stand for.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize
from ordermart.operators.sizing import broadcast_if_small

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
EMAIL = r"[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)"
    r"|\+\d{1,3}(?:[ .-]\(?\d{1,4}\)?)?(?:[ .-]?\d{2,4}){2,4}(?!\w)"
)
# What is replaced wherever it starts a word; people's names follow further down.
ENTITIES = (
    r"(?<![\w.%+-])(?:"
    rf"{EMAIL}"
    rf"|{_SECRET}[A-Za-z0-9_/+-]{{8,}}"
    r"|(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)"
    r"|\d{3}-\d{2}-\d{4}(?![\w-])"
    rf"|(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"
    rf"|{PHONE}"
    r"|\d(?:[ -]?\d){12,18}(?!\w)"
    r")"
)
# A text without any of these has no such entity: the full pattern is not tried on it.
HINT = r"[0-9@=:]|AKIA|ASIA"

MALE = r"Mr\.?|Herrn?|Señor|Sr\.|Monsieur|[Гг]осподин|[Κκ]ύριος"
FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Señora|Sra\.|Madame|Mme\.?|[Гг]оспожа|[Κκ]υρία"
# Usual first names, which introduce a surname as a title does; none is also a common word.
MALE_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Steven Andrew "
    "Kevin Brian George Edward Peter Hans Jürgen Klaus Wolfgang Stefan Andreas Matthias Jonas Felix José Juan Carlos Luis Miguel "
    "Antonio Javier Jean Pierre Jacques François Philippe Giovanni Giuseppe Ahmed Mohammed Muhammad Александр Сергей Дмитрий "
    "Андрей Алексей Иван Γιώργος Γιάννης Κώστας Νίκος"
)
FEMALE_NAMES = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Margaret Emily Michelle Laura Anna Emma Julia "
    "Sabine Ursula Monika Petra Katharina Claudia Maria María Carmen Ana Isabel Lucía Marta Elena Marie Sophie Isabelle Nathalie "
    "Camille Giulia Francesca Fatima Aisha Елена Ольга Наталья Татьяна Ирина Анна Мария Ελένη Κατερίνα Βασιλική"
)
# Capitalised words that begin the next sentence or line rather than go on with a name.
OPENERS = (
    "Thank Thanks The This That These Those There They Then We You Your Our It Its He She His Her In On At If When Where What Who "
    "Why How Please And But Or For From With After Before Since However Because Today Yesterday Tomorrow Dear Regards Sincerely "
    "Der Die Wir Sie Ich Es Und Aber Oder Vielen Danke Bitte Mit Für Nach Wenn Heute Gestern Gracias Por Para Pero Cuando Hoy "
    "Nous Vous Merci Pour Avec Mais Quand Bonjour Спасибо Мы Вы Он Она Это Но Если Ευχαριστώ Εμείς Αυτό Αν"
)


def _any_of(words: str) -> str:
    return rf"(?:{'|'.join(words.split())})(?![\p{{L}}'’-])"


_NAME = rf"(?!{_any_of(OPENERS)})\p{{Lu}}[\p{{L}}'’-]+"
PEOPLE = (
    rf"(?<!\p{{L}})(?:(?:{MALE}|{FEMALE}) +{_NAME}(?: \p{{Lu}}\.)?(?: {_NAME}){{0,2}}"
    rf"|(?=\p{{Lu}}){_any_of(f'{MALE_NAMES} {FEMALE_NAMES}')}(?: \p{{Lu}}\.)?(?: {_NAME}){{1,2}})"
)

# Given names by script and gender, and syllables of surnames by script.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl Diego Emil Felix Gustav Hugo Ivo Jonas Karim Leo Marco Nils Oscar Paul",
    ("latin", "f"): "Alma Bianca Clara Dora Elena Frida Greta Helga Ines Julia Karla Lena Marta Nora Olga Paula",
    ("cyrillic", "m"): "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Макар Никита Олег Павел Роман Степан",
    ("cyrillic", "f"): "Алла Белла Вера Галина Дарья Ева Зоя Инна Кира Лидия Майя Нина Ольга Полина Раиса София",
    ("greek", "m"): "Άρης Βασίλης Γιάννης Δήμος Ηλίας Θάνος Ιάσων Κώστας Λάμπρος Μάνος Νίκος Ορέστης Πέτρος Σπύρος Τάσος Φώτης",
    ("greek", "f"): "Άννα Βάσω Γεωργία Δήμητρα Ελένη Ζωή Ηρώ Θάλεια Ιωάννα Κατερίνα Λίνα Μαρία Νίκη Ξένια Όλγα Ρένα",
}
SYLLABLES = {
    "latin": "ba del fi gor hum jas ka lin mo ner pol ri sen tav ul wey",
    "cyrillic": "ба вел ги дор жум зак ка лин мо нер пол ри сен тав ул фед",
    "greek": "βα δελ φι γορ θυμ ζακ κα λιν μο νερ πολ ρι σεν ταβ ουλ ξε",
}
HEX = "0123456789abcdef"
# A form is crowded if the texts hold more than one in so many of its possible surrogates.
CROWDED = 8
# How often a permutation changes each place.
PASSES = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pick(words: str, digit: Column) -> Column:
    """One of sixteen words by a hexadecimal digit."""
    return F.element_at(F.array(*map(F.lit, words.split())), (F.instr(F.lit(HEX), digit)).cast("int"))


def _by_script(text: Column, choose) -> Column:
    return (
        F.when(text.rlike(r"\p{IsCyrillic}"), choose("cyrillic")).when(text.rlike(r"\p{IsGreek}"), choose("greek")).otherwise(choose("latin"))
    )


def _reshaped(text: Column, noise: Column) -> Column:
    """``text`` with every digit and letter replaced by one of its kind; hexadecimal stays so."""
    letters = F.when(text.rlike("^[0-9a-f]+$"), F.translate(noise, HEX, "abcdefabcdefabcd"))
    made = F.struct(
        F.translate(noise, HEX, "0123456789135792").alias("digits"),
        letters.otherwise(F.translate(noise, HEX, "bdfgklmnprstvaeo")).alias("letters"),
    )

    def shape(made: Column) -> Column:
        def one(char: Column, k: Column) -> Column:
            at = k % 128 + 1
            return (
                F.when(char.between("0", "9"), F.substring(made["digits"], at, F.lit(1)))
                .when(char.between("a", "z"), F.substring(made["letters"], at, F.lit(1)))
                .when(char.between("A", "Z"), F.upper(F.substring(made["letters"], at, F.lit(1))))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(text, ""), one), "")

    return _let(made, shape)


def _checksum(number: Column) -> Column:
    digits = F.reverse(F.filter(F.split(F.regexp_replace(number, r"\D", ""), ""), lambda c: c != ""))
    doubled = F.transform(digits, lambda c, k: c.cast("int") * (1 + k % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def kind_of(entity: Column) -> Column:
    """The kind of a match of ``ENTITIES``; null for a long number that is no card number."""
    return (
        F.when(entity.rlike(f"^{_SECRET}[^@]*$") | entity.rlike("^A[KS]IA"), "secret")
        .when(entity.contains("@"), "email")
        .when(entity.rlike(rf"^({_OCTET}\.){{3}}{_OCTET}$"), "ip")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "national_id")
        .when(entity.rlike(f"^(?:{PHONE})$"), "phone")
        .when(_checksum(entity) % 10 == 0, "card")
    )


def body_of(entity: Column) -> Column:
    """The part of a match of ``ENTITIES`` to replace: without what introduces a secret and
    without a country's dialling code."""
    head = rf"^(?:{_SECRET}(?!.*@)|A[KS]IA(?=[A-Z0-9]{{16}}$)|\+1(?=\d{{10}}$)|\+\d{{1,3}}(?=[ .(-]))"
    return F.regexp_replace(entity, head, "")


def unit_of(entity: Column) -> Column:
    """What a match of ``ENTITIES`` stands for: its kind, a colon and the part to replace.

    Phone and card numbers are their digits alone, however they are written.
    """
    kind, body = kind_of(entity), body_of(entity)
    return F.concat(kind, F.lit(":"), F.when(kind.isin("phone", "card"), F.regexp_replace(body, r"\D", "")).otherwise(body))


def _written_like(digits: Column, body: Column) -> Column:
    """``digits`` with the spaces, brackets and marks of ``body``."""

    def one(char: Column, k: Column) -> Column:
        before = F.regexp_replace(F.substring(body, F.lit(1), k + 1), r"\D", "")
        return F.when(char.between("0", "9"), F.substring(digits, F.length(before), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(body, ""), one), "")


def surrogate(unit: Column, attempt: Column, secret: str) -> Column:
    """A stand-in for ``unit``; another ``attempt`` gives another one, a negative one that of a permutation."""
    seed = F.concat_ws("\x1f", F.lit(secret), unit, attempt.cast("string"))
    drawn = F.struct(
        F.regexp_replace(unit, "^[a-z_]+:", "").alias("text"),
        F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256)).alias("noise"),
    )
    other = _let(drawn, lambda x: _stand_in(unit, x["text"], x["noise"], attempt))
    return F.when(attempt < 0, _permuted(unit, secret)).otherwise(other)


def _permuted(unit: Column, secret: str) -> Column:
    """``unit``'s image under a keyed permutation of everything of its kind and form.

    One place after the other is shifted by a hash of all the others, which can be undone.
    """
    text = F.regexp_replace(unit, "^[a-z_]+:", "")
    ip, card = unit.startswith("ip:"), unit.startswith("card:")
    # A card's last digit follows from the others.
    text = F.when(card, F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    places = F.when(ip, F.split(text, r"\.")).otherwise(F.split(text, ""))

    def place(char: Column) -> Column:
        first = F.when(char.rlike("^[a-z]$"), 97).when(char.rlike("^[A-Z]$"), 65)
        number = char.rlike("^[0-9]+$")
        return F.struct(
            char.alias("char"),
            first.alias("first"),
            F.when(ip, 256).when(number, 10).when(first.isNotNull(), 26).otherwise(1).alias("size"),
            F.when(number, char.try_cast("int")).when(first.isNotNull(), F.ascii(char) - first).otherwise(0).alias("value"),
        )

    def shift(places: Column) -> Column:
        def step(values: Column, n: Column) -> Column:
            at = n % F.size(places)
            others = F.array_join(F.transform(values, lambda v, k: F.when(k == at, "").otherwise(v.cast("string"))), ",")
            seed = F.concat_ws("\x1f", F.lit(secret), F.substring_index(unit, ":", 1), n.cast("string"), others)
            by = F.conv(F.substring(F.sha2(seed, 256), 1, 12), 16, 10).cast("long")
            moved = lambda v, k: F.when(k == at, F.pmod(v + by, F.get(places, at)["size"]).cast("int")).otherwise(v)
            return F.transform(values, moved)

        values = F.aggregate(F.sequence(F.lit(0), PASSES * F.size(places) - 1), F.transform(places, lambda p: p["value"]), step)
        written = F.zip_with(
            places,
            values,
            lambda p, v: F.when(p["first"].isNotNull(), F.char(p["first"] + v)).when(p["size"] > 1, v.cast("string")).otherwise(p["char"]),
        )
        return F.when(ip, F.array_join(written, ".")).otherwise(F.array_join(written, ""))

    made = _let(F.transform(places, place), shift)
    return F.when(card, _let(made, _with_check_digit)).otherwise(made)


def crowded(units: DataFrame) -> DataFrame:
    """The units of fixed length whose form has too few surrogates for all of them; column: unit."""
    text = F.regexp_replace("unit", "^[a-z_]+:", "")
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")
    ip = F.col("unit").startswith("ip:")
    letters = F.when(text.rlike("^[0-9a-f]+$"), 6.0).otherwise(16.0)
    many = F.pow(F.lit(10.0), F.length(F.regexp_replace(text, "[^0-9]", ""))) * F.pow(letters, F.length(F.regexp_replace(text, "[^A-Za-z]", "")))
    # A phone number's first digit is 2 or more; a card's first digit stays and its last one follows.
    many = F.when(ip, 254.0**4).when(F.col("unit").startswith("phone:"), many * 0.8).when(F.col("unit").startswith("card:"), many / 100).otherwise(many)
    fixed = units.filter(~F.col("unit").rlike("^(email|given_m|given_f|family):"))
    fixed = fixed.select("unit", F.when(ip, "ip").otherwise(F.concat(F.substring_index("unit", ":", 1), form)).alias("form"), many.alias("many"))
    full = fixed.groupBy("form").agg(F.count("*").alias("n"), F.min("many").alias("many")).filter(F.col("n") * CROWDED > F.col("many"))
    return fixed.join(broadcast_if_small(materialize(full.select("form"), "forms")), "form").select("unit")


def _stand_in(unit: Column, text: Column, noise: Column, attempt: Column) -> Column:
    digit = [F.substring(noise, k, 1) for k in range(1, 6)]
    octets = [(F.conv(F.substring(noise, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)]

    def syllables(script: str) -> Column:
        # One more with each attempt, so that a name is free in the end.
        more = F.filter(F.split(F.substring(noise, F.lit(9), attempt), ""), lambda d: d != "")
        return F.array_join(F.transform(more, lambda d: _pick(SYLLABLES[script], d)), "")

    def surname(script: str) -> Column:
        return F.initcap(F.concat(*(_pick(SYLLABLES[script], d) for d in digit[:4]), syllables(script)))

    def given(gender: str) -> Column:
        # Longer names keep the ending, which tells the gender.
        return _by_script(text, lambda script: F.initcap(F.concat(syllables(script), F.lower(_pick(GIVEN[script, gender], digit[0])))))

    def shaped(made: Column) -> Column:
        # Later attempts make short addresses longer, so that one is free in the end.
        more = F.substring(F.translate(noise, HEX, "bdfgklmnprstvaeo"), F.lit(9), attempt)
        card = F.concat(F.substring(text, 1, 1), F.substring(made, F.lit(2), F.length(text) - 2))
        return (
            F.when(unit.startswith("email:"), F.concat(more, F.regexp_replace(made, r"\.[^.]*$", ".example")))
            .when(unit.startswith("phone:"), F.regexp_replace(made, r"^(\D*)[01]", "$17"))
            .when(unit.startswith("card:"), _let(card, _with_check_digit))
            .otherwise(made)
        )

    return (
        F.when(unit.startswith("ip:"), F.concat_ws(".", *octets))
        .when(unit.startswith("given_m:"), given("m"))
        .when(unit.startswith("given_f:"), given("f"))
        .when(unit.startswith("family:"), _by_script(text, surname))
        .otherwise(_let(_reshaped(text, noise), shaped))
    )


def _with_check_digit(card: Column) -> Column:
    return F.concat(card, ((10 - _checksum(F.concat(card, F.lit("0"))) % 10) % 10).cast("string"))


def entities_in(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITIES), F.lit(0))).otherwise(F.array().cast("array<string>"))


def names_in(text: Column) -> Column:
    """Units of the names that a title or a usual first name introduces: the last word is the surname."""

    def units(match: Column) -> Column:
        words = F.split(F.regexp_replace(F.regexp_replace(match, rf"^(?:{MALE}|{FEMALE}) +", ""), r" \p{Lu}\.", ""), " ")
        given = F.when(match.rlike(rf"^(?:(?:{FEMALE}) |{_any_of(FEMALE_NAMES)})"), "given_f:").otherwise("given_m:")
        return F.transform(words, lambda w, k: F.concat(F.when(k == F.size(words) - 1, "family:").otherwise(given), w))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PEOPLE), F.lit(0)), units)))


def colliding(units: DataFrame, secret: str) -> DataFrame:
    """(unit, attempt) of the units whose first surrogate is taken.

    A surrogate is taken if it is itself an entity in the texts, or that of a smaller unit; names
    are compared without regard to case.
    Units of a crowded form have the attempt -1: their permutation takes no surrogate twice.
    """
    tried = materialize(units.withColumn("attempt", F.lit(0)), "units")
    real = F.regexp_replace("unit", "^[a-z_]+:", "")
    entities = tried.select(F.lower(real).alias("surrogate")).distinct()
    permuted = materialize(crowded(tried).withColumn("attempt", F.lit(-1)), "permuted")
    if not permuted.isEmpty():
        tried = materialize(tried.join(permuted.select("unit"), "unit", "left_anti"), "units")
    while True:
        drawn = tried.withColumn("surrogate", F.lower(surrogate(F.col("unit"), F.col("attempt"), secret)))
        # One surrogate is settled for the unit that has tried longest, then for the smallest one.
        owners = drawn.groupBy("surrogate").agg(F.count("*").alias("n"), F.min(F.struct(-F.col("attempt"), "unit"))["unit"].alias("owner"))
        taken = owners.join(entities.withColumn("real", F.lit(True)), "surrogate", "left").filter("n > 1 OR real")
        taken = materialize(taken.select("surrogate", F.when(F.col("real").isNull(), F.col("owner")).alias("owner")), "taken")
        if taken.isEmpty():
            return tried.filter("attempt > 0").unionByName(permuted)
        lost = F.col("taken") & ~F.col("unit").eqNullSafe(F.col("owner"))
        again = drawn.join(broadcast_if_small(taken.withColumn("taken", F.lit(True))), "surrogate", "left")
        tried = materialize(again.select("unit", (F.col("attempt") + F.coalesce(lost, F.lit(False)).cast("int")).alias("attempt")), "units")


def replace_entities(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` for e-mail and IP addresses, phone, card and national
    id numbers, passwords and access keys, and people's names.

    A number is the same one whether it is written with spaces, marks, brackets or none, and with
    or without a dialling code; its surrogate is written as it was found.  A name is found where a
    title or a usual first name introduces it and then replaced in the whole text, also where it
    stands in capitals; given names keep their gender and names their script.  Other names are not
    found.  A capitalised word right behind a name is part of it, unless it is one of ``OPENERS``.
    Everything else in a text stays as it is;
    null and empty texts stay, too.  ``replaced`` (an existing column of that name goes) lists
    the kinds of the found entities in their order, names last.
    """
    columns = docs.drop("replaced").columns
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("own"))
    text_of = F.col("own")[text]
    found = found.withColumns({"entities": entities_in(text_of), "names": names_in(text_of)})
    # A name in capitals is the same name.
    people = F.transform("names", F.lower)
    units = F.concat(F.filter(F.transform("entities", unit_of), lambda u: u.isNotNull()), people)
    found = found.withColumn("units", F.coalesce(units, F.array().cast("array<string>")))
    retries = colliding(found.filter(F.size("units") > 0).select(F.explode("units").alias("unit")).distinct(), secret)

    if retries.isEmpty():
        found = found.withColumn("attempts", F.lit(None).cast("map<string,int>"))
    else:
        # Texts that hold a unit with a later attempt carry these attempts; equal texts share them.
        digest = F.xxhash64(text_of)
        held = found.filter(F.size("units") > 0).select(digest.alias("digest"), F.explode("units").alias("unit")).distinct()
        attempts = held.join(broadcast_if_small(retries), "unit").groupBy("digest")
        attempts = attempts.agg(F.map_from_entries(F.collect_list(F.struct("unit", "attempt"))).alias("attempts"))
        found = found.withColumn("digest", digest).join(broadcast_if_small(materialize(attempts, "attempts")), "digest", "left")

    def stand_in(unit: Column) -> Column:
        return surrogate(unit, F.coalesce(F.element_at("attempts", unit), F.lit(0)), secret)

    def replaced(entity: Column) -> Column:
        def keep_form(parts: Column) -> Column:
            unit, body = parts["unit"], parts["body"]
            head = F.substring(entity, F.lit(1), F.length(entity) - F.length(body))
            new = _let(stand_in(unit), lambda new: F.when(unit.rlike("^(phone|card):"), _written_like(new, body)).otherwise(new))
            return F.concat(head, new)

        return F.coalesce(_let(F.struct(unit_of(entity).alias("unit"), body_of(entity).alias("body")), keep_form), entity, F.lit(""))

    # All names change in one pass over what was written, so no stand-in is taken for a name.
    written = F.transform("names", lambda unit: F.regexp_replace(unit, "^[a-z_]+:", ""))
    words = F.concat(written, F.transform(written, F.upper))
    by_length = F.sort_array(F.transform(words, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))), asc=False)
    longest = F.array_join(F.transform(by_length, lambda x: x["word"]), "|")
    names = F.struct(
        words.alias("words"),
        F.transform(people, stand_in).alias("new"),
        F.concat(F.lit(r"(?<!\p{L})(?:"), longest, F.lit(r")(?!\p{L})")).alias("pattern"),
    )

    def renamed(part: Column, names: Column) -> Column:
        def one(word: Column) -> Column:
            at = (F.array_position(names["words"], word).cast("int") - 1) % F.size(names["new"]) + 1
            return _let(F.element_at(names["new"], at), lambda new: F.when(word == F.upper(word), F.upper(new)).otherwise(new))

        new = F.transform(F.regexp_extract_all(part, names["pattern"], F.lit(0)), one)
        return F.array_join(F.flatten(F.zip_with(F.split(part, names["pattern"], -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    known = F.col("entities")
    between = F.when(F.size(known) > 0, F.split(text_of, ENTITIES, -1)).otherwise(F.array(text_of))
    between = F.when(F.size("names") > 0, _let(names, lambda x: F.transform(between, lambda part: renamed(part, x)))).otherwise(between)
    new = F.array_join(F.flatten(F.zip_with(between, known, lambda part, entity: F.array(part, replaced(entity)))), "")
    new = F.when((F.size(known) > 0) | (F.size("names") > 0), new).otherwise(text_of)

    kinds = F.transform("units", lambda u: F.substring_index(u, ":", 1))
    return found.select(*[(new if c == text else F.col("own")[c]).alias(c) for c in columns], kinds.alias("replaced"))
