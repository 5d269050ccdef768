"""Keyed pseudonyms for personal data that keep its format, so equal values stay linked across documents.

Values are found by pattern and validated: card numbers by their check digit,
addresses of machines by their range, dates by the calendar.  Each valid value
is replaced by another valid one of the same form, through a Feistel network: in
turn, one half of the value is shifted by a keyed hash of the other half.  That
is a permutation of all values of the form, so two different values never get
the same pseudonym, and only the key leads back.

Everything is built of SQL functions.  Texts are neither shuffled nor joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.texts import packed_row, read

# For trials; real runs pass a secret of their own, as whoever has the key can undo the pseudonyms.
TRIAL_KEY = "starhouse trial key"
ROUNDS = 8

# A look ahead for the first characters comes first, as it is what most places in a text fail at once.
# A domain has at most 127 labels of 63 characters; the bound also keeps the search shallow in a long run of labels.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,63}"
DATE = r"(?<![\p{L}\p{N}/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# Eight groups of hex digits, or fewer around a double colon.
LONG_ADDRESS = (r"(?<![\p{L}\p{N}:])(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){7}"
                r"|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){1,5}::[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,4})(?![\p{L}\p{N}:])")
CARD = (r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?![\p{L}\p{N}])")
# Social security numbers of the United States.
SOCIAL = r"(?<![\p{L}\p{N}-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\p{L}\p{N}-])"
# International bank account numbers, whole or in groups of four.
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)(?![\p{L}\p{N}])"
PHONE = (r"(?<![\p{L}\p{N}+])(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5})(?!\d)")
# National numbers in groups: 415-555-0123, 020 7946 0958, 06 12 34 56 78 and 030 12345678.
NATIONAL = (r"(?<![\p{L}\p{N}+.,/()-])(?:(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}|0\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}"
            r"|0\d(?:[ .-]\d{2}){4}|0\d{1,4}[ /-]\d{6,8})(?![\p{L}\p{N}])")
SECRET = r"(?<=(?i:token|secret|key|password)[\"']?\s{0,2}[=:]\s{0,2}[\"']?)[0-9a-fA-F]{32,64}(?![\p{L}\p{N}])"
NUMBERS = (rf"(?=\d)(?:{DATE}|{ADDRESS}|{CARD}|{SOCIAL}|{NATIONAL})|(?=[+(]\d){PHONE}|(?=[0-9a-fA-F]{{32}}){SECRET}"
           rf"|(?=[A-Z]{{2}}\d\d){ACCOUNT}|(?=[0-9a-fA-F]{{1,4}}:[0-9a-fA-F]){LONG_ADDRESS}")
PERSONAL = rf"{EMAIL}|{NUMBERS}"

DIGITS, LATIN, CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Every letter turns into one that is upper case where it is; other characters of an address stay.
LETTERS = (DIGITS, LATIN, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω")
HEX_DIGITS = ("0123456789abcdef",)

DATE_FORMS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "M/d/yyyy", "d/M/yyyy")
FIRST_DAY = "1900-01-01"
DAY_RADIX = 270  # dates are permuted within spans of 270 x 270 days, one of which starts on the first day


def keyed_hash(key: str, form: str, turn: Column, value: Column) -> Column:
    """64 hex digits that depend on the key, the form of the value, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(form), turn.cast("string"), value.cast("string")), 256)


def feistel(left: Column, right: Column, shift: Callable[[Column, Column, Column, bool], Column]) -> Column:
    """Both halves after all rounds; ``shift(half, other, round, is_left)`` gives the half that the round replaces."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("left"), right.alias("right")),
        lambda halves, turn: F.when(
            turn % 2 == 1, F.struct(shift(halves["left"], halves["right"], turn, True).alias("left"), halves["right"].alias("right"))
        ).otherwise(F.struct(halves["left"].alias("left"), shift(halves["right"], halves["left"], turn, False).alias("right"))))


def permuted_number(number: Column, left_radix: int, right_radix: int, key: str, form: str) -> Column:
    """Another number below ``left_radix * right_radix``."""
    def shift(half: Column, other: Column, turn: Column, is_left: bool) -> Column:
        amount = F.conv(F.substring(keyed_hash(key, form, turn, other), 1, 12), 16, 10).cast("bigint")
        return F.pmod(half + amount, F.lit(left_radix if is_left else right_radix)).cast("bigint")

    halves = feistel((number / right_radix).cast("bigint"), F.pmod(number, F.lit(right_radix)).cast("bigint"), shift)
    return halves["left"] * right_radix + halves["right"]


def permuted_text(text: Column, key: str, form: str, alphabets: tuple[str, ...]) -> Column:
    """``text`` with every character replaced within its alphabet; characters of no alphabet stay."""
    def shift(half: Column, other: Column, turn: Column, is_left: bool) -> Column:
        digest = keyed_hash(key, form, turn, other)

        def moved(char: Column, at: Column) -> Column:
            amount = F.conv(F.substr(digest, (at % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = char
            for alphabet in alphabets:
                place = F.instr(F.lit(alphabet), char)
                out = F.when((char != "") & (place > 0), F.substr(
                    F.lit(alphabet), F.pmod(place - 1 + amount, F.lit(len(alphabet))) + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), moved), "")

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = feistel(F.substr(text, F.lit(1), middle), F.substr(text, middle + 1, F.length(text)), shift)
    return F.concat(halves["left"], halves["right"])


def has_check_digit(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    return F.call_function("luhn_check", digits)


def refilled(form: Column, digits: Column, place: str = "[0-9]") -> Column:
    """``form`` with its digits, or what else ``place`` matches, replaced by ``digits`` in their order."""
    until = lambda i: F.length(F.regexp_replace(F.substr(form, F.lit(1), i + 1), place.replace("[", "[^", 1), ""))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
        c.rlike(place), F.substr(digits, until(i), F.lit(1))).otherwise(c)), "")


def other_email(value: Column, key: str) -> Column:
    """The part before the @ is permuted, alike in upper and lower case; the mail domain stays."""
    name = F.substring_index(value, "@", 1)
    moved = permuted_text(F.lower(name), key, "email", LETTERS)
    recased = F.zip_with(F.split(name, ""), F.split(moved, ""), lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(recased, ""), F.lit("@"), F.substring_index(value, "@", -1))


def other_phone(value: Column, key: str) -> Column:
    """The digits after the country code or the leading 0 or 1 are permuted; their grouping does not matter."""
    before = F.regexp_extract(value, r"^(?:\+1|\+\d{1,3}(?=[ .(-])|1(?=[ .-])|\(?0)[ .-]?(?:\(0\))?", 0)
    rest = F.substr(value, F.length(before) + 1, F.length(value))
    return F.concat(before, refilled(rest, permuted_text(F.regexp_replace(rest, "[^0-9]", ""), key, "phone", (DIGITS,))))


def other_card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last makes the number valid again; its grouping does not matter."""
    digits = F.regexp_replace(value, "[ -]", "")
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card", (DIGITS,))
    check = F.filter(F.array(*map(F.lit, DIGITS)), lambda digit: has_check_digit(F.concat(body, digit)))
    return refilled(value, F.concat(body, F.element_at(check, 1)))


def other_social(value: Column, key: str) -> Column:
    """Another valid number: areas 001 to 899 but 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.split(value, "-")[i].cast("bigint") for i in range(3))
    areas, groups, serials = 898, 99, 9999
    number = ((area - F.when(area > 666, 2).otherwise(1)) * groups + group - 1) * serials + serial - 1
    moved = F.array(permuted_number(number, areas * groups, serials, key, "social"))

    def written(n: Column) -> Column:
        place = (n / (groups * serials)).cast("bigint")
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1),
                               F.pmod((n / serials).cast("bigint"), F.lit(groups)) + 1, F.pmod(n, F.lit(serials)) + 1)

    return F.element_at(F.transform(moved, written), 1)


def account_remainder(account: Column) -> Column:
    """An account number without blanks as a number, its first four characters last and letters from 10 to 35, modulo 97."""
    turned = F.concat(F.substr(account, F.lit(5), F.length(account)), F.substr(account, F.lit(1), F.lit(4)))
    value = lambda c: F.instr(F.lit(DIGITS + CAPITALS), c) - 1
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda n, c: F.when(c == "", n).when(
        value(c) < 10, (n * 10 + value(c)) % 97).otherwise((n * 100 + value(c)) % 97))


def other_account(value: Column, key: str) -> Column:
    """What follows the country and the check digits is permuted, and these are made valid again."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.substr(plain, F.lit(1), F.lit(2)), permuted_text(F.substr(plain, F.lit(5), F.length(plain)), key, "account", (DIGITS, CAPITALS))
    check = F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    return refilled(value, F.concat(country, check, body), "[0-9A-Z]")


def other_secret(value: Column, key: str) -> Column:
    """Other hex digits, the same ones whatever the case; upper case stays upper case, and mixed case becomes lower case."""
    moved = permuted_text(F.lower(value), key, "secret", HEX_DIGITS)
    return F.when((value == F.upper(value)) & (value != F.lower(value)), F.upper(moved)).otherwise(moved)


def other_long_address(value: Column, key: str) -> Column:
    """Other hex digits in the same groups, in lower case."""
    return refilled(F.lower(value), permuted_text(F.regexp_replace(F.lower(value), ":", ""), key, "long address", HEX_DIGITS), "[0-9a-f]")


def other_address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("bigint"))
    moved = F.array(permuted_number(number, 1 << 16, 1 << 16, key, "address"))
    octets = F.transform(moved, lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))
    return F.element_at(octets, 1)


def other_date(value: Column, key: str) -> Column:
    """Another day of the same span of about 200 years, in the same notation."""
    out = value
    for form in reversed(DATE_FORMS):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.to_date(F.lit(FIRST_DAY))).cast("bigint")
        within = F.pmod(day, F.lit(DAY_RADIX**2))
        moved = (day - within + permuted_number(within, DAY_RADIX, DAY_RADIX, key, "date")).cast("int")
        fits = F.length(value) < 10 if form[0] in "Md" and form[1] == "/" else F.length(value) == 10
        out = F.when(fits & day.isNotNull(), F.date_format(F.date_add(F.to_date(F.lit(FIRST_DAY)), moved), form)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value found by ``PERSONAL``, or the value itself if it is not valid."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    octets_fit = F.forall(F.split(value, r"\."), lambda part: part.cast("int") <= 255)
    return (F.when(value.contains("@"), other_email(value, key))
            .when(whole(r"\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{2}\.\d{2}\.\d{4}"), other_date(value, key))
            .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), F.when(octets_fit, other_address(value, key)).otherwise(value))
            .when(whole(SOCIAL), other_social(value, key))
            .when(value.contains(":"), other_long_address(value, key))
            .when(whole(ACCOUNT), F.when(account_remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1, other_account(value, key)).otherwise(value))
            .when(whole(rf"[+(].*|{NATIONAL}"), other_phone(value, key))
            .when(whole(r"[\d -]{13,19}"), F.when(has_check_digit(F.regexp_replace(value, "[ -]", "")), other_card(value, key)).otherwise(value))
            .otherwise(other_secret(value, key)))


def pseudonymise(docs: DataFrame, key: str = TRIAL_KEY, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_pseudonyms``, the number of replacements.

    Found are e-mail addresses, telephone numbers (with a country code, an area code in brackets, or
    in groups as written within a country), card numbers with a valid check digit, bank account and
    social security numbers, IPv4 and IPv6 addresses, full dates and hexadecimal credentials assigned to a
    name.  All other columns stay, whatever their names, but for an earlier ``n_pseudonyms``.  A NULL text stays NULL
    with none replaced.  Texts of any length are searched whole, repeated rows get equal pseudonyms, and an
    empty table gives an empty result.
    """
    text, found, moved = F.col("text"), F.col("found"), F.col("moved")
    search = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    # Every value has an @ or a digit, and most texts have neither.
    searched = F.when(F.contains("text", F.lit("@")), search(PERSONAL)).when(text.rlike("[0-9]"), search(NUMBERS))
    rows = docs.select(packed_row(docs), docs[text_col].alias("text")).withColumn("found", searched)
    rows = rows.withColumn("moved", F.transform("found", lambda value: pseudonym(value, key)))
    joined = F.array_join(F.zip_with(F.split("text", PERSONAL, -1), "moved", lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")
    changed = F.filter(F.zip_with("found", "moved", lambda old, new: old != new), lambda x: x)
    kept = [F.when(F.size(found) > 0, joined).otherwise(text).alias(c) if c == text_col else F.col("row").getField(c).alias(c)
            for c in docs.columns if c.lower() != "n_pseudonyms"]
    return rows.select(*kept, F.coalesce(F.size(changed), F.lit(0)).alias("n_pseudonyms"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = TRIAL_KEY) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data, and how many there are."""
    return pseudonymise(read(spark, data_dir, "documents").select("doc_id", "text"), key)
