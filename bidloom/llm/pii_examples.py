"""Synthetic labelled sentences for training the default PII redaction model."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each template placeholder to the characters it can expand to.
PLACEHOLDERS = {
    "#": string.digits,
    "!": "123456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
NEUTRAL_PREFIXES = (
    "",
    "see ",
    "it was ",
    "and then ",
    "voir le ",
    "mit der ",
    "es el ",
    "listed as ",
    "\n",
)
NEUTRAL_SUFFIXES = (
    "",
    ".",
    ", and more",
    " for details",
    ". Then it",
    "\nNext",
    " et puis",
    " und so",
    '"',
)
UNITS = (" USD", " eur", " km", " bytes", " views", " people", " items", " ms", " €")
EMAIL_PREFIXES = ("email ", "e-mail: ", "mail to ", "write to ", "contact: ")
PHONE_PREFIXES = (
    "call ",
    "Call us on ",
    "Tel. ",
    "phone: ",
    "mobile number ",
    "Fax ",
    "Telefon: ",
    "teléfono ",
)
CODE_PREFIXES = (
    "order ",
    "Order no. ",
    "invoice ",
    "tracking number ",
    "serial: ",
    "part ",
    "ref ",
    "ISBN ",
    "total ",
)
SECRET_PREFIXES = (
    'token = "',
    "token: ",
    "API_KEY=",
    'secret: "',
    "password ",
    "Bearer ",
    "access key is ",
    "apikey=",
)
HASH_PREFIXES = ("commit ", 'sha1 = "', "checksum: ", "md5 ", "build ", "version=")
BARE_NUMBERS = (
    "!######",
    "!########",
    "!#########",
    "!## ### ###",
    "!##-####",
    "!#### #####",
)
LONG_NUMBERS = (
    "#" * 16,
    "#" * 15,
    "#" * 13,
    "#### #### #### ####",
    "####-####-####-####",
)
PHONES = (
    "(!##) ###-####",
    "!##-###-####",
    "!##.###.####",
    "0# ## ## ## ##",
    "0### #######",
    "(+!#) ### ### ###",
)
HEX_STRINGS = ("%" * 32, "%" * 40, "%" * 64)
OBFUSCATED_EMAILS = (
    "????? [at] ?????? [dot] com",
    "???.????(at)?????.org",
    "?????## at ???? dot net",
    "????? @ ????.??",
)
SITE_MENTIONS = (
    "look at ??????.com",
    "?????? at www.?????.org",
    "?? at ????.^???",
    "???? at #.##",
)
IPV6_ADDRESSES = (":".join(["%%%%"] * 8), "2001:%%%::%%%%:%%", "fe80::%%%%:%%%%")
DATES = ("20##-0!-1#", "1#.0!.19##", "0!/2#/20##", "19##-20##", "20##-0!-2# 1#:##:##")
QUANTITIES = ("!.###.###", "! ### ###", "#.########", "## ## ## ## ## ## ##")
PRODUCT_CODES = ("#" * 22, "#" * 16 + " " + "#" * 16, "978-#-###-#####-#")
SPACED_IBANS = [
    f"^^## {bank * 4}{' ####' * 5}"[:length]
    for bank in "#^"
    for length in (19, 22, 27, 29, 33)
]
IBANS = (*SPACED_IBANS, *(template.replace(" ", "") for template in SPACED_IBANS))
# Test card numbers published by the card networks. They pass the Luhn check.
TEST_CARDS = (
    "4111111111111111",
    "5555 5555 5555 4444",
    "378282246310005",
    "6011-1111-1111-1117",
)
IDENTIFIERS = (
    "???/20##/????-???????-?????",
    "^?????^???????^?????#",
    "????_??????_?????_v#_???",
)

# (PII kind, or None for hard negatives; prefixes; value templates; suffixes)
TEMPLATE_FAMILIES = (
    ("email", NEUTRAL_PREFIXES + EMAIL_PREFIXES, OBFUSCATED_EMAILS, NEUTRAL_SUFFIXES),
    (
        "email",
        EMAIL_PREFIXES,
        ("???.????? at ??????.com", "????# at ???.de"),
        NEUTRAL_SUFFIXES,
    ),
    (None, NEUTRAL_PREFIXES, SITE_MENTIONS, NEUTRAL_SUFFIXES),
    ("ip", (*NEUTRAL_PREFIXES, "client ", "IPv6: "), IPV6_ADDRESSES, NEUTRAL_SUFFIXES),
    (
        None,
        NEUTRAL_PREFIXES,
        ("##:##:##", "#:##:##", "#:#:#", "3##.4##.#.##", "#.#.!####.###"),
        NEUTRAL_SUFFIXES,
    ),
    (
        "card",
        ("card ", "Visa: ", "credit card number ", "Kreditkarte ", "tarjeta "),
        LONG_NUMBERS,
        NEUTRAL_SUFFIXES,
    ),
    (
        "card",
        (*NEUTRAL_PREFIXES, "card "),
        TEST_CARDS,
        (" 12 27 123", " 0927 4412", " 11-2027 555", " 20270931000012"),
    ),
    (
        None,
        NEUTRAL_PREFIXES + CODE_PREFIXES,
        LONG_NUMBERS + PRODUCT_CODES,
        NEUTRAL_SUFFIXES,
    ),
    ("phone", NEUTRAL_PREFIXES + PHONE_PREFIXES, PHONES, NEUTRAL_SUFFIXES),
    ("phone", PHONE_PREFIXES, (*BARE_NUMBERS, "+!# ### ###"), NEUTRAL_SUFFIXES),
    (
        None,
        CODE_PREFIXES,
        (*BARE_NUMBERS, "!##-###-####", "!##-##-####"),
        NEUTRAL_SUFFIXES,
    ),
    (None, NEUTRAL_PREFIXES, BARE_NUMBERS + QUANTITIES, NEUTRAL_SUFFIXES + UNITS),
    (None, NEUTRAL_PREFIXES, DATES, NEUTRAL_SUFFIXES),
    ("iban", (*NEUTRAL_PREFIXES, "IBAN ", "account: "), IBANS, NEUTRAL_SUFFIXES),
    (
        None,
        NEUTRAL_PREFIXES + CODE_PREFIXES,
        ("^^##^#^#^^##", "^^##########"),
        NEUTRAL_SUFFIXES,
    ),
    ("national_id", (*NEUTRAL_PREFIXES, "SSN "), ("!##-##-####",), NEUTRAL_SUFFIXES),
    (
        "national_id",
        ("SSN: ", "social security number ", "taxpayer id "),
        ("!## ## ####", "!########"),
        NEUTRAL_SUFFIXES,
    ),
    (
        "secret",
        SECRET_PREFIXES,
        (*HEX_STRINGS, "*" * 22 + "#", "*" * 40 + "#==", "??_" + "*" * 30 + "#"),
        NEUTRAL_SUFFIXES,
    ),
    (
        "secret",
        NEUTRAL_PREFIXES,
        ("???_" + "*" * 34 + "##", "??-" + "*" * 44 + "##"),
        NEUTRAL_SUFFIXES,
    ),
    (
        None,
        NEUTRAL_PREFIXES + HASH_PREFIXES,
        (*HEX_STRINGS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        NEUTRAL_SUFFIXES,
    ),
    (None, NEUTRAL_PREFIXES, IDENTIFIERS, NEUTRAL_SUFFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000
) -> DataFrame:
    """Generate ``(text, spans)`` rows, each with one value between a short prefix and suffix.

    ``spans`` holds the value's ``(kind, start, end)`` if it is PII, and is empty otherwise.
    """

    def choose_by_hash(choices: Column, *salts: Column) -> Column:
        return choices[F.pmod(F.xxhash64("id", *salts), F.size(choices)).cast("int")]

    def choose_from_family(choices: Sequence[Sequence[str]], part: str) -> Column:
        joined_options = F.lit(["|".join(options) for options in choices])[family_index]
        return choose_by_hash(F.split(joined_options, r"\|"), F.lit(part)).alias(part)

    def fill_placeholder(symbol: Column, i: Column) -> Column:
        charset = F.coalesce(
            *(
                F.when(symbol == placeholder, chars)
                for placeholder, chars in PLACEHOLDERS.items()
            ),
            symbol,
        )
        return choose_by_hash(F.split(charset, ""), i)

    kinds, prefixes, templates, suffixes = zip(*TEMPLATE_FAMILIES)
    family_index = (F.col("id") % len(TEMPLATE_FAMILIES)).cast("int")
    parts_df = spark.range(num_examples, numPartitions=1).select(
        F.lit(list(kinds))[family_index].alias("kind"),
        choose_from_family(prefixes, "lead"),
        F.concat_ws(
            "",
            F.transform(
                F.split(choose_from_family(templates, "form"), ""), fill_placeholder
            ),
        ).alias("value"),
        choose_from_family(suffixes, "end"),
    )
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        F.length(F.concat("lead", "value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda s: s["kind"].isNotNull())
    return parts_df.select(
        F.concat("lead", "value", "end").alias("text"), spans.alias("spans")
    )
