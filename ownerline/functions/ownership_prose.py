"""Column expressions that extract owners and ownership periods from English text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    flatten,
    forall,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from ownerline.functions.cells import bind_once

PARENT, ULTIMATE = "parent", "guo"

# Company name suffixes: abbreviations written with a full stop, then all legal forms.
_ABBREVIATED = r"(?i:Ltd|Pvt|Pte|Co|Corp|Inc|Bros)|\p{Lu}\.\p{L}"
_LEGAL_FORM = rf"(?:{_ABBREVIATED}|(?i:Limited|Private|Corporation|Company|Trust|GmbH|AG|SAS|SA|BV|NV|KK|LLC|PLC))"
_SENTENCE_STARTERS = "In|From|Between|During|Since|Until|Over|Despite|The|It|Its|A|No"
_INITIAL = r"[\p{Lu}\p{Lo}]"
# A full stop ends a sentence unless it is part of a name, as in "Pvt. Ltd." or "J. Smith".
_SENTENCE_END = (
    rf"\s(?<=[.!?]\s)(?:\s*(?=(?:{_SENTENCE_STARTERS}) )"
    rf"|(?<!(?:\b(?i:Pvt|Pte|Co|St|Mr|Dr)| \p{{Lu}})\.\s)\s*(?={_INITIAL})(?!{_LEGAL_FORM}\b))"
    r"|\n\s*\n|(?m:^[-*] )|(?:;|,? and) (?=(?:its |the )?(?:global )?ultimate)"
)

_YEAR = r"(?:18|19|20)\d\d"
_RANGE_END = (
    rf"(?: ?[-–—] ?| (?:to|until|till|through) )(?:{_YEAR}|(?:the )?present|now|today)"
)
_PERIOD = (
    rf"(?i:\bbetween {_YEAR} and {_YEAR}\b|\b{_YEAR}{_RANGE_END}\b\+?|\A{_YEAR}(?=:)"
    rf"|\b(?:from|since|during|in|until|till|through) {_YEAR}(?:{_RANGE_END}| onwards?)?\b\+?)"
)
_SAME_PERIOD = r"(?i:\b(?:in|over|during|for|at) (?:that|this|those|the same) (?:period|time|years)\b)"
_ACQUISITION = r"\b(?:acquired|bought|purchased|taken over|took over|sold to|became)\b"
_RETAINED = r"(?:who|which|and) (?:held|kept|owned|retained) it\b"
_BE = "(?:was|were|is|are|has been|have been|became|remained)"
_OWNS = (
    "(?:own(?:ed|s)?|control(?:led|s)?|held|holds?|acquired|bought|purchased|took over)"
)

# (role, pattern) pairs, where the capture group holds the owners. The first match takes precedence.
_RELATIONS = (
    (ULTIMATE, r"\b[Uu]ltimately (?:(?:owned|controlled|held) )?by (.+)"),
    (
        ULTIMATE,
        r"\b[Uu]ltimate (?:control|ownership) (?:lay|lies|rest(?:ed|s)|remained) with (.+)",
    ),
    (
        ULTIMATE,
        rf"\b(?:[Uu]ltimate (?:owner|parent)|GUO)s?(?: of [^:]+?)?(?::| {_BE}) (.+)",
    ),
    (
        ULTIMATE,
        rf"\A(.+?)(?: has| have)? (?:ultimately {_OWNS}|{_BE} (?:the|its) (?:global )?ultimate)\b",
    ),
    (PARENT, r"\b((?i:no) (?:direct )?parent|independent(?= company|\.?\z))\b"),
    (PARENT, r"\b(?:subsidiary|unit|division|joint venture) (?:of|between) (.+)"),
    (
        PARENT,
        r"\b(?i:owned|held|controlled|acquired|bought|purchased|taken over)(?: directly| jointly)? by (.+)",
    ),
    (PARENT, r"\b(?:belong(?:ed|s)|sold|passed) to (.+)"),
    (
        PARENT,
        rf"\b(?:[Pp]arent|[Oo]wner)(?:s| compan(?:y|ies))?(?: of [^:]+?)?(?::| {_BE}) (.+)",
    ),
    (PARENT, rf"\A(.+?) {_BE} (?:the|its) (?:direct |sole )?(?:parent|owner)"),
    (
        PARENT,
        rf"\A(.+?)(?: has| have)?(?: jointly| directly)? {_OWNS} (?:the (?:company|firm)\b|it\b|{_INITIAL})",
    ),
)
# Matches clauses that negate ownership or describe a deal that was never completed.
_NEGATED_OWNERSHIP = (
    r"\b(?:not|never|nor|(?:no|\ANo)(?! (?:direct )?parent)|denied|bid for|planned|proposed|called off|lapsed|failed"
    r"|would|might|almost)\b|n't\b"
)
_SELF_REFERENCE = r"(?i)\A(?:the (?:company|firm)|it)\.?\z"
_OWNERSHIP_KEYWORDS = (
    r"(?i)\b(?:own|parent|subsidiar|control|acqui|held|holds?\b|stake|sold|merge|joint venture|t(?:ook|aken) over|guo"
    r"|belong|bought|purchased|passed to|ultimate|independent|unit of|division of)"
)
# Matches a comma-delimited aside unrelated to ownership. Its dates and negations do not apply to the claim.
_ASIDE = rf", (?:which|who|an?) (?![^,]*(?:{_OWNERSHIP_KEYWORDS}))[^,]*+,?"
# Sentinels for a clause boundary and for a continuation clause, which reuses the previous verb. Neither occurs in text.
_CUT, _GOES_ON = "\uffff", "\ufffe"
_CONJUNCTION = r",? (?:and then|and later|and|then|but)"
_CLAUSE_ENDS = {
    rf"({_YEAR}),? when ": f"$1{_CUT}in $1 ",
    rf"(?:(?<=\d{{4}}|\+|present){_CONJUNCTION}|,? (?:and then|and later|then|but))( {_PERIOD})? (?:(?:by|of|to) )?"
    rf"(?={_INITIAL})": f"{_CUT}{_GOES_ON}$1 ",
    rf"{_CONJUNCTION}( {_PERIOD}),? (?:by|of|to) ": f"{_CUT}{_GOES_ON}$1 ",
    rf"; (?=\p{{Ll}})|, (?!{_RETAINED})(?=which |who |an? )"
    rf"|,? (?:and|but|while|whereas) (?=(?:{_PERIOD},? )?(?:it|the company|the firm|{_BE}) )": _CUT,
}
# Words used to express ownership. What remains of a clause without these and the owners identifies the owned company.
_STOP_WORDS = """
    a acquired an are as became been belonged belongs between bought by companies company control controlled controls
    direct directly division eventually finally firm fully global guo guos had has have held hold holds however is it
    its joint jointly later lay lies majority now of over own owned owner owners ownership owns parent parents passed
    purchased recorded remained rested rests run sold sole still subsidiary taken the then thereafter to took ultimate
    ultimately unit venture was were wholly with
""".split()
# Words that never appear in a name. "of", "and" and "for" are left out because names can contain them.
_NON_NAME_WORDS = (
    r"(?<=\A|\s)(?:after|as|at|before|but|by|from|had|has|in|is|it|its|later|on|since|that|then|through|to|until|was"
    r"|were|when|which|while|who|with)(?=\s|\z)"
)

# Names can contain "and" and commas, so these only separate owners after a legal form or a closing parenthesis.
# "and" is also a separator when preceded by three words and followed by two that do not end in a legal form.
_OWNER_SEPARATOR = (
    r"\s*(?:;|<br ?/?>)\s*|\s+/\s+"
    rf"|(?=,|\s+and)(?<=\)|\b{_LEGAL_FORM}\.?)(?:,?\s+and|(?<!Co\.),)\s+(?!{_LEGAL_FORM}\b)"
    rf"|(?= and )(?<=\S \S{{1,30}} \S{{1,30}}) and (?={_INITIAL}\S+ (?!{_LEGAL_FORM}\b){_INITIAL})"
    r"|(?:,? and|,) (?=\p{Lu}\p{L}+(?: States| Kingdom)?-based )"
)
_COUNTRY_PREFIX = r"\A(\p{Lu}[\p{L}. ]*)-based "
_STAKE = r"\s*\([\d.]+ ?%\)"
_COUNTRY_SUFFIX = r"\s*\((?:based in )?([^()]*)\)\z"


def trimmed(text: Column) -> Column:
    return btrim(text, lit(" \t\n"))


def _split_clauses(sentence: Column) -> Column:
    """Split a sentence into clauses. Those without a subject inherit the sentence's, so they are attributed correctly."""
    delimited = regexp_replace(sentence, _ASIDE, "")
    for pattern, replacement in _CLAUSE_ENDS.items():
        delimited = regexp_replace(delimited, pattern, replacement)

    def fill_missing_subjects(parts: Column) -> Column:
        subject = regexp_extract(
            bare_claim(parts[0]),
            rf"(?s)\A(.*?)(?: (?:{_BE}|{_OWNS}|had|belonged)\b|\z)",
            1,
        )
        return transform(
            parts,
            lambda part: when(
                part.rlike(rf"\A{_BE} "), concat_ws(" ", subject, part)
            ).otherwise(part),
        )

    return bind_once(split(delimited, _CUT), fill_missing_subjects)


def clauses(text: Column) -> Column:
    """Extract ownership clauses from sentences and list items. Dates and negations are scoped to each clause."""

    def is_ownership_related(part: Column) -> Column:
        return part.startswith(_GOES_ON) | part.rlike(_OWNERSHIP_KEYWORDS)

    sentences = transform(
        F.filter(split(text, _SENTENCE_END), is_ownership_related), trimmed
    )
    return F.filter(flatten(transform(sentences, _split_clauses)), is_ownership_related)


def strip_continuation_marker(clause: Column) -> Column:
    return trimmed(replace(clause, lit(_GOES_ON)))


def stated_period(sentence: Column) -> Column:
    """Extract a sentence's date phrases, or null if it has none. An acquisition year is treated as a start year."""
    phrases = nullif(
        array_join(regexp_extract_all(sentence, lit(_PERIOD), 0), " "), lit("")
    )
    return when(
        sentence.rlike(_ACQUISITION), regexp_replace(phrases, r"(?i)\Ain", "from")
    ).otherwise(phrases)


def parse_period_years(period: Column) -> dict[str, Column]:
    """Parse a period into ``start_year`` and ``end_year``. Open bounds are null; a standalone year sets both."""
    years = regexp_extract_all(period, lit(_YEAR), 0).cast("array<int>")
    is_open_ended = (size(years) == 1) & period.rlike(
        r"(?i)\b(?:from|since|onwards?|present|now|today)\b|[-–]\s*\z"
    )
    return {
        "start_year": when(
            ~period.rlike(r"(?i)\A(?:until|till|through)"), get(years, 0)
        ),
        "end_year": when(
            ~is_open_ended & ~period.contains("+"), try_element_at(years, lit(-1))
        ),
    }


def bare_claim(clause: Column) -> Column:
    """Strip date phrases from a clause so they are not parsed as part of a name."""
    without_dates = regexp_replace(
        clause, rf",? ?(?:{_PERIOD}|{_SAME_PERIOD})(?:[,:]|\.\z)?", ""
    )
    return trimmed(regexp_replace(without_dates, rf"(?s),? {_RETAINED}.*", ""))


def stated_relation(claim: Column) -> Column:
    """Extract the ``role`` and raw ``owners`` text from a date-stripped claim, or null if no pattern matches.

    For a continuation clause, which reuses the previous clause's verb, only the role is null.
    """
    candidates = [
        when(
            claim.rlike(pattern),
            struct(lit(role).cast("string"), regexp_extract(claim, pattern, 1)),
        )
        for role, pattern in (
            (role, f"(?s){regex}")
            for role, regex in (*_RELATIONS, (None, f"{_GOES_ON} (.+)"))
        )
    ]
    return coalesce(*candidates).cast("struct<role: string, owners: string>")


def _content_words(text: Column) -> Column:
    words = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.filter(
        words,
        lambda word: ~array_contains(
            split(lit(" ".join(_STOP_WORDS)), " "), lower(word)
        ),
    )


def claim_rejection_reason(
    claim: Column, owners: Column, period: Column, company: Column
) -> Column:
    """Return why a date-stripped claim is rejected (``denied``, ``other_company`` or ``unparsed``), or null if valid.

    The owned entity must refer to ``company``, either by a pronoun or by the leading words of its name. If the report
    does not give the company's name, any name at the start of the clause is accepted.
    """

    def get_rejection_reason(entity_words: Column) -> Column:
        company_prefix = F.slice(_content_words(company), 1, size(entity_words))
        matches_name = lower(array_join(entity_words, " ")) == lower(
            array_join(company_prefix, " ")
        )
        is_proper_name = forall(
            entity_words, lambda word: word.rlike(rf"\A(?:{_INITIAL}|\d|and\z)")
        )
        is_target_company = (size(entity_words) == 0) | coalesce(
            matches_name, is_proper_name & ~claim.startswith(owners)
        )
        has_owner_value = owners.rlike(
            rf"{_INITIAL}|\b{_LEGAL_FORM}\b|\A(?:no |none|unknown|independent)"
        )
        has_two_periods = period.rlike(
            rf"(?i){_YEAR}.* (?:from|since|in|during|between) "
        )
        is_ambiguous = (
            regexp_replace(owners, r"\([^()]*\)", "").rlike(_NON_NAME_WORDS)
            | has_two_periods
        )
        return (
            when(claim.rlike(_NEGATED_OWNERSHIP), "denied")
            .when(owners.isNull(), "unparsed")
            .when(
                owners.rlike(_SELF_REFERENCE) | ~is_target_company & is_proper_name,
                "other_company",
            )
            .when(~is_target_company | ~has_owner_value | is_ambiguous, "unparsed")
        )

    return bind_once(
        _content_words(replace(claim, owners, lit(" "))), get_rejection_reason
    )


def strip_full_stop(owners: Column) -> Column:
    """Remove a trailing full stop unless it is part of an abbreviation."""
    return regexp_replace(owners, rf"(?<!\b(?:{_ABBREVIATED}))\.\z", "")


def split_owners(owners: Column) -> Column:
    return split(owners, _OWNER_SEPARATOR)


def parse_name_and_country(owner: Column) -> tuple[Column, Column]:
    """Parse ``Japan-based Name`` or ``Name (Japan)`` into a name and a nullable country, dropping any stake."""
    cleaned = trimmed(regexp_replace(owner, _STAKE, ""))
    country = coalesce(
        *[
            nullif(regexp_extract(cleaned, regex, 1), lit(""))
            for regex in (_COUNTRY_PREFIX, _COUNTRY_SUFFIX)
        ]
    )
    return regexp_replace(cleaned, f"{_COUNTRY_PREFIX}|{_COUNTRY_SUFFIX}", ""), trimmed(
        country
    )
