"""PII candidate patterns and their labeling functions, written as Spark SQL expressions.

A vote is +1, -1 or 0 (abstain). Expressions can reference a candidate's ``value``, its ``digits``,
its lowercased ``words``, the text immediately before it (``ahead``) and after it (``behind``), and
``cues``: the three preceding words, nearest first.
Patterns use possessive quantifiers where possible to avoid catastrophic backtracking and stack
overflows.
"""

from dataclasses import dataclass

from statcube.functions.sql import literal, literal_list

TEXT_LABELERS = ("regex", "gazetteer", "context")
LABELERS = (*TEXT_LABELERS, "usage")

# Common given names and surnames in English, German, Spanish, French and Portuguese.
GIVEN_NAMES = """
    alice ana andrea anna antonio barbara carlos carmen charles daniel david elizabeth emma
    francisco george hans james jane jean jennifer joão john jose josé juan julia klaus laura linda
    lucas luis manuel maria maría marie mary michael patricia paul pedro peter pierre richard robert
    sarah sofia sophie susan thomas ursula william
"""
SURNAMES = """
    anderson bernard brown costa davis dubois fernández fischer garcia garcía gonzález johnson jones
    lee lópez martin martínez meyer miller moreau müller oliveira pereira petit rodríguez santos
    schmidt schneider silva smith souza taylor wagner weber williams wilson
"""
# Words indicating that a capitalized phrase is not a person's name.
NON_PERSON_WORDS = """
    airport avenue bank church city college commons company corporation county foundation general
    hospital hotel inc institute license ltd museum public river road san school states street the
    university
"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
ROLE_MAILBOXES = "abuse admin help info noreply postmaster sales support webmaster"
DIALLING_CODES = "1 7 20 27 31 33 34 39 44 49 52 54 55 57 61 62 63 81 82 86 90 91 92"
STREET_TYPES = "ave avenue blvd boulevard drive lane rd road st street"
# Words indicating that the following number is a reference number rather than PII.
REFERENCE_CUES = (
    "build doi invoice isbn issue order part release serial sku ticket version"
)

# Words that precede a person's name, and words that immediately precede a non-person name.
NAME_CUES = "dear dr frau herr mr mrs ms name patient señor señora signed"
NON_PERSON_CUES = "an in into near the"

_LUHN_CHECK = (
    "aggregate(sequence(1, length(digits)), 0, (total, i) -> total + int(substring("
    "IF(i % 2 = 1, '0123456789', '0246813579'), int(substring(digits, -i, 1)) + 1, 1))) % 10 = 0"
)


def _matches(pattern: str, expr: str = "value") -> str:
    return f"{expr} RLIKE {literal(pattern)}"


def _contains_any(array_expr: str, words: str) -> str:
    return f"arrays_overlap({array_expr}, array({literal_list(words.split())}))"


def _checked(min_digits: int, max_digits: int) -> str:
    return f"IF(length(digits) BETWEEN {min_digits} AND {max_digits}, {_LUHN_CHECK}, false)"


def _vote(positive: str = "false", negative: str = "false") -> str:
    return f"CASE WHEN {negative} THEN -1 WHEN {positive} THEN 1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return f"IF({condition}, 1, -1)"


def _cue_vote(positive: str, negative: str = REFERENCE_CUES) -> str:
    return _vote(_contains_any("cues", positive), _contains_any("cues", negative))


@dataclass(frozen=True)
class PiiKind:
    """A PII type: its candidate regex, the condition for a ``certain`` match, and three labelers.

    The fourth labeler votes on whether ``proper_words`` are used as proper nouns across the corpus.
    """

    name: str
    pattern: str
    certain: str = "false"
    regex: str = "0"
    gazetteer: str = "0"
    context: str = "0"
    proper_words: str = "CAST(array() AS array<string>)"


_IS_VALID_IP = _matches(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
_IS_VALID_PHONE = "length(digits) BETWEEN 8 AND 15"
# Card number prefixes and lengths of the major card networks.
_MATCHES_CARD_NETWORK = _matches(
    r"^(4.{12}|4.{15}|5[1-5].{14}|3[47].{13}|6.{15})$", "digits"
)
_MAILBOX_VOTE = _vote(
    _contains_any("words", MAIL_PROVIDERS),
    _contains_any("slice(words, 1, 1)", ROLE_MAILBOXES),
)
_EMAIL_CUE_VOTE = _cue_vote("contact correo email mail reach write")
_PHONE_CUE_VOTE = _cue_vote(
    "call cell fax mobile phone tel telefon telefone telephone teléfono whatsapp"
)
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,20}+"
_HAS_NAME_IN_EXPECTED_POSITION = " OR ".join(
    [
        _contains_any("slice(words, 1, size(words) - 1)", GIVEN_NAMES),
        _contains_any("slice(words, -1, 1)", SURNAMES),
    ]
)
# A non-final surname or a final given name suggests something named after a person, not a person.
_NAME_GAZETTEER_VOTE = f"""CASE
    WHEN {_contains_any("words", NON_PERSON_WORDS)} THEN -1
    WHEN {_HAS_NAME_IN_EXPECTED_POSITION} THEN 1
    ELSE {_vote(negative=_contains_any("words", GIVEN_NAMES + SURNAMES))}
END"""
# Capitalization is uninformative in headings, repeated words and two-letter abbreviations.
_HAS_INFORMATIVE_CAPITALIZATION = f"""
    ({_matches(r"\p{Ll}[,:]? \z", "ahead")} OR {_matches(r"^,? \p{Ll}", "behind")})
    AND words = array_distinct(words) AND forall(slice(words, -2, 2), word -> length(word) > 2)
"""

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        regex=_binary_vote(_matches(r"\.[A-Za-z]{2,24}$")),
        gazetteer=_MAILBOX_VOTE,
        context=_EMAIL_CUE_VOTE,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        certain=_IS_VALID_IP,
        regex=_binary_vote(_IS_VALID_IP),
        gazetteer=_vote(negative=_matches(r"^(0|127|255)\.")),
        context=_cue_vote("address client host ip login server"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        certain=_checked(16, 19),
        regex=_binary_vote(_checked(13, 19)),
        # A quarter of all numbers start with a valid card prefix, so only a mismatch is informative.
        gazetteer=_vote(negative=f"NOT {_MATCHES_CARD_NETWORK}"),
        context=_cue_vote(
            "amex card carte cartão credit debit karte mastercard tarjeta visa"
        ),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=_IS_VALID_PHONE,
        regex=_binary_vote(_IS_VALID_PHONE),
        gazetteer=_vote(
            _matches(f"^({'|'.join(DIALLING_CODES.split())}).{{7}}", "digits")
        ),
        context=_PHONE_CUE_VOTE,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.-].)[0-9]{1,4}+(?:\) ?|[ ./-])[0-9]{3,5}+[ .-][0-9]{4}(?![ .-]?[0-9])",
        regex=_vote(_matches(r"^(\([0-9]+\) ?|[0-9]{3}-)[0-9]+-")),
        gazetteer=_vote(negative=_matches("^8(00|66|77|88)", "digits")),
        context=_PHONE_CUE_VOTE,
    ),
    PiiKind(
        "spelt_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        regex=_binary_vote(_matches(r"\W[A-Za-z]{2,24}$")),
        gazetteer=_MAILBOX_VOTE,
        context=_EMAIL_CUE_VOTE,
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w.-].)[0-9]{2}(?:-[0-9]{2}-[0-9]{4}|(?:\.[0-9]{3}){2}-[0-9]{2})(?!-?\w)",
        regex=_binary_vote("NOT " + _matches("^(000|666)|-00-|-0000")),
        context=_cue_vote("cpf security ssn taxpayer"),
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}+(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}+(?!\p{{L}})",
        gazetteer=_binary_vote(_contains_any("words", STREET_TYPES)),
        context=_cue_vote("address live lives resides ship"),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,20}}+(?: {_CAPITALIZED_WORD_PATTERN}){{1,3}}+(?!\p{{L}})",
        gazetteer=_NAME_GAZETTEER_VOTE,
        context=_vote(
            _contains_any("cues", NAME_CUES),
            f"{_contains_any('cues', 'under')} OR {_contains_any('slice(cues, 1, 1)', NON_PERSON_CUES)}",
        ),
        # Use only the last two words, as the first may be capitalized because it starts a sentence.
        proper_words=f"IF({_HAS_INFORMATIVE_CAPITALIZATION}, slice(split(value, ' '), -2, 2), array())",
    ),
)
