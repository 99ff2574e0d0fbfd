"""Replace personal data in text by pseudonyms of the same format.

Numbers, dates, addresses and credentials are found by pattern and, where their
format has a rule, checked against it. Each is then mapped by a keyed Feistel
network to another value of its format: digits stay digits, a card number keeps
a right check digit, a date stays a date. The mapping is one to one and depends
only on the key, so equal values stay linked across documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rounds of the Feistel network; even, so that both halves end where they began.
ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])|(?<![\d./])\d\d[./]\d\d[./](?:19|20)\d\d(?![\d/]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<![\w(+])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\d-])"
#: The usual groups of card numbers; they come first, so that a number beside them is not taken in.
GROUPS = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![\w/-]|\.\d))?|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-])"
DIGITS = r"\d(?:[ -]?\d){12,18}"
CARD = rf"(?<![\w.-])(?:{GROUPS}|(?!(?:\d{{1,3}} )+{GROUPS}){DIGITS}(?![\w-]))"
NAMES = "(?i:password|passwd|token|secret|api_key)"
SECRET = rf"(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)|(?<!\w){NAMES}\s?[=:]\s?\"?[A-Za-z0-9_+/-]{{8,}}+"

ANY = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, PHONE, CARD, SECRET))
#: Every value above holds a digit or an @, or begins with one of these words.
HINT = f"[0-9@]|AKIA|{NAMES}"
#: Longer values are hashed before each place is, so that the work grows with their length and not its square.
LONG = 256

#: A range of 73,000 days as two symbols, and where it begins.
DAYS, FIRST_DAY = (250, 292), "1900-01-01"


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """`docs` with personal data in the text replaced, and `n_replaced`.

    E-mail and IP addresses, phone, card and social security numbers, dates,
    access keys and assigned passwords or tokens are replaced. Digit runs that
    fail the check of their format (card check digit, calendar, number ranges)
    stay, as does all other text, character by character. A null text stays null
    with 0 replacements. An input column `n_replaced` is replaced. Rows are
    neither added nor removed.

    Keep `key` secret: whoever has it can undo the mapping.
    """
    results = ("n_replaced", text_column.lower())
    others = [c for c in docs.columns if c.lower() not in results]
    text = docs[f"`{text_column}`"]
    rows = docs.select(
        F.struct(F.lit(0), *[docs[f"`{c}`"] for c in others]).alias("row"),
        text.alias("text"),
        F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("found"),
    )
    parted = F.transform("found", lambda value: F.struct(value.alias("found"), _behind_card(value).alias("rest")))
    parted = F.transform(parted, lambda x: F.struct(F.substring(x["found"], F.lit(1), F.length(x["found"]) - F.length(x["rest"])).alias("value"), x["rest"].alias("rest")))
    known = F.transform(parted, lambda x: F.struct(x["value"].alias("value"), x["rest"].alias("rest"), _kind(x["value"]).alias("kind")))
    coded = F.transform(known, lambda x: F.struct(x["value"].alias("value"), x["rest"].alias("rest"), x["kind"].alias("kind"), _numbers(x["value"], x["kind"]).alias("coded")))
    drawn = F.transform(coded, lambda x: F.struct(x["value"].alias("value"), x["rest"].alias("rest"), x["kind"].alias("kind"), feistel(x["coded"]["numbers"], x["coded"]["sizes"], F.concat(F.lit(f"{key}|"), x["coded"]["form"])).alias("numbers")))
    rows = rows.withColumn("new", F.when(F.size("found") > 0, F.transform(drawn, lambda x: F.concat(F.coalesce(_written(x["value"], x["kind"], x["numbers"]), x["value"]), x["rest"]))))
    between = F.split("text", ANY, -1)
    joined = F.concat_ws("", F.flatten(F.zip_with(between, "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    replaced = F.size(F.filter(F.arrays_zip("found", "new"), lambda x: x["found"] != x["new"]))
    columns = {c: F.col(f"row.`{c}`") for c in others} | {text_column: F.when(F.col("new").isNull(), F.col("text")).otherwise(joined)}
    return rows.select(*[columns[c].alias(c) for c in docs.columns if c in columns], F.when(F.col("new").isNull(), 0).otherwise(replaced).alias("n_replaced"))


def feistel(values: Column, sizes: Column, key: Column) -> Column:
    """A keyed permutation of the arrays that hold, at each place, a number below that place's size.

    In turn each half is shifted, place by place, by a hash of the other half.
    """
    half = F.floor(F.size(values) / 2)

    def one_round(state: Column, number: Column) -> Column:
        first = F.pmod(number, F.lit(2)) == 1
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        seed = F.concat_ws(",", key, number.cast("string"), F.concat_ws(".", other.cast("array<string>")))

        seed = F.when(F.size(state) > LONG, F.sha2(seed, 256)).otherwise(seed)

        def shifted(seed: Column, value: Column, place: Column) -> Column:
            by = F.conv(F.substring(F.sha2(F.concat_ws("/", seed, place.cast("string")), 256), 1, 12), 16, 10).cast("long")
            return F.when((place < half) == first, F.pmod(value + by, F.element_at(sizes, (place + 1).cast("int")))).otherwise(value)

        return _once(seed, lambda seed: F.transform(state, lambda value, place: shifted(seed, value, place)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values, one_round)


def _once(value: Column, result: Callable[[Column], Column]) -> Column:
    """`result` of a value that is computed once, not again for each element of an array."""
    return F.transform(F.array(value), lambda x: result(x))[0]


def _full(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _digits(text: Column) -> Column:
    return F.split(F.regexp_replace(text, r"\D", ""), "").cast("array<long>")


def _behind_card(value: Column) -> Column:
    """A short number at the end of a value that is a card number without it, and none with it."""
    last = r"[ -]\d{1,3}$"
    card = F.regexp_replace(value, last, "")
    return F.when(_full(value, DIGITS) & value.rlike(last) & _full(card, DIGITS) & ~_is_card(value) & _is_card(card), F.regexp_extract(value, last, 0)).otherwise("")


def _is_card(value: Column) -> Column:
    return _check_sum(_digits(value)) % 10 == 0


def _kind(value: Column) -> Column:
    """The format of a found value; null if it fails the format's check."""
    parts = lambda pattern: F.split(value, pattern).cast("array<long>")
    day = lambda pattern: F.date_diff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date")).between(0, DAYS[0] * DAYS[1] - 1)
    area, group, serial = (F.element_at(parts("-"), i) for i in (1, 2, 3))
    return (
        F.when(value.contains("@"), "mail")
        .when(value.rlike(f"^(?:AKIA|{NAMES})"), "secret")
        .when(_full(value, r"\d{1,3}(?:\.\d{1,3}){3}"), F.when(F.forall(parts(r"\."), lambda p: p < 256), "ip"))
        .when(_full(value, r"\d{4}-\d\d-\d\d"), F.when(day("yyyy-MM-dd"), "yyyy-MM-dd"))
        .when(_full(value, r"\d\d\.\d\d\.\d{4}"), F.when(day("dd.MM.yyyy"), "dd.MM.yyyy"))
        .when(_full(value, r"\d\d/\d\d/\d{4}"), F.when(day("dd/MM/yyyy"), "dd/MM/yyyy").when(day("MM/dd/yyyy"), "MM/dd/yyyy"))
        .when(_full(value, r"\d{3}-\d{2}-\d{4}"), F.when((area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0), "social"))
        .when(_full(value, DIGITS), F.when(_is_card(value), "card"))
        .otherwise("phone")
    )


def _numbers(value: Column, kind: Column) -> Column:
    """A value as numbers, their sizes, and what else of its format keeps values apart."""
    sizes = lambda *n: F.array(*[F.lit(x).cast("long") for x in n])
    coded = lambda numbers, sizes, form: F.struct(numbers.alias("numbers"), sizes.alias("sizes"), form.alias("form"))
    parts = F.split(value, r"[.-]").cast("array<long>")
    day = F.date_diff(F.try_to_timestamp(value, kind).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    area = F.element_at(parts, 1)
    social = F.array(area - F.when(area > 666, 2).otherwise(1), F.element_at(parts, 2) - 1, F.element_at(parts, 3) - 1)
    card = _digits(value)
    # Letters and digits of other values change within their class, except for a
    # country code, an assignment's name and a mail domain's ending.
    base = _once(_changing(value, kind), lambda span: F.transform(F.split(value, ""), lambda c, i: F.when((i < span["start"]) | (i >= span["end"]), 0).otherwise(_base(c))))
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a")
    letters = F.zip_with(F.split(value, ""), base, lambda c, b: F.when(b > 0, F.ascii(c) - b).otherwise(0).cast("long"))
    return (
        F.when(kind == "ip", coded(parts, sizes(256, 256, 256, 256), kind))
        .when(kind == "social", coded(social, sizes(898, 99, 9999), kind))
        .when(kind == "card", coded(F.slice(card, F.lit(1), F.size(card) - 1), F.array_repeat(F.lit(10).cast("long"), F.size(card) - 1), kind))
        .when(kind.contains("yyyy"), coded(F.array(F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1]))), sizes(*DAYS), F.lit("date")))
        .when(kind.isNotNull(), coded(letters, F.transform(base, lambda b: F.when(b == 48, 10).when(b > 48, 26).otherwise(1).cast("long")), F.concat(kind, form)))
    )


def _changing(value: Column, kind: Column) -> Column:
    """Where the letters and digits that change start and end."""
    start = F.length(F.regexp_extract(value, r"^(?:AKIA|\w+\s?[=:]\s?\"?|\+\d{1,3}(?=[ .(-]))", 0))
    end = F.length(value) - F.when(kind == "mail", F.length(F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0))).otherwise(0)
    return F.struct(start.alias("start"), end.alias("end"))


def _base(char: Column) -> Column:
    """The code of the first letter or digit of an ASCII character's class; 0 for others."""
    return F.when(char.rlike("^[0-9]$"), 48).when(char.rlike("^[A-Z]$"), 65).when(char.rlike("^[a-z]$"), 97).otherwise(0)


def _written(value: Column, kind: Column, numbers: Column) -> Column:
    """Permuted numbers in the format of `value`."""
    nth = lambda i: F.element_at(numbers, i)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (nth(1) * DAYS[1] + nth(2)).cast("int"))
    area = nth(1) + F.when(nth(1) >= 665, 2).otherwise(1)
    card = F.concat(numbers, F.array(F.pmod(-_check_sum(F.concat(numbers, F.array(F.lit(0).cast("long")))), F.lit(10))))
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
    spaced = F.transform(F.split(value, ""), lambda c, i: F.when(_base(c) == 48, F.element_at(card, place(i)).cast("string")).otherwise(c))
    letters = F.zip_with(F.split(value, ""), numbers, lambda c, n: F.struct(c.alias("c"), n.alias("n"), _base(c).alias("b")))
    written = _once(_changing(value, kind), lambda span: F.transform(letters, lambda x, i: F.when((x["b"] > 0) & (i >= span["start"]) & (i < span["end"]), F.char(x["b"] + x["n"])).otherwise(x["c"])))
    return (
        F.when(kind == "ip", F.concat_ws(".", numbers.cast("array<string>")))
        .when(kind == "social", F.format_string("%03d-%02d-%04d", area, nth(2) + 1, nth(3) + 1))
        .when(kind == "card", F.concat_ws("", spaced))
        .when(kind.contains("yyyy"), F.call_function("date_format", moved, kind))
        .when(kind.isNotNull(), F.concat_ws("", written))
    )


def _check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten for a valid card number."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, double(d)).otherwise(d)), F.lit(0).cast("long"), lambda a, d: a + d)
