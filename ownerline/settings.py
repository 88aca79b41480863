"""Study configuration, model pricing and missing-value tokens."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

DEFAULT_MODEL = "gpt-5"

# The two billable stages, as they appear in file names and logs, and the model tool each one requests.
RESEARCH_STAGE = "websearch"
STRUCTURING_STAGE = "json"
STAGE_TOOLS = {RESEARCH_STAGE: "web_search", STRUCTURING_STAGE: "code_interpreter"}


class TokenRates(NamedTuple):
    """Prices in USD per million tokens."""

    input: float
    cached: float
    output: float


# List prices of the supported models.
PRICES = {
    "gpt-5": TokenRates(1.25, 0.125, 10.0),
    "gpt-5-mini": TokenRates(0.25, 0.025, 2.0),
    "gpt-5-nano": TokenRates(0.05, 0.005, 0.4),
}

# Typical (min, max) cost per call, in cents.
STAGE_COST_CENTS = {RESEARCH_STAGE: (10, 20), STRUCTURING_STAGE: (5, 10)}

# Placeholder strings that models output for missing values.
PLACEHOLDERS = (
    "",
    "None",
    "NA",
    "N/A",
    "NA (independent)",
    "N/A (not yet incorporated)",
    "[]",
    "<NA>",
    "Not applicable (standalone)",
)

# Strings that pandas parses as missing values when reading CSV.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps country aliases to the canonical names used in the panel.
COUNTRY_ALIASES = {"USA": "United States"}


@dataclass(frozen=True)
class StudyConfig:
    """Configuration for building prompts and panels. Defaults to Indian companies from 1995 to 2015."""

    country: str = "India"
    first_year: int = 1995
    last_year: int = 2015
    placeholders: tuple[str, ...] = PLACEHOLDERS
    country_aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    prices: Mapping[str, TokenRates] = field(default_factory=PRICES.copy)

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    def require_price(self, model: str) -> None:
        """Raise ``ValueError`` if the model has no configured price, so a run fails before incurring costs."""
        if model not in self.prices:
            raise ValueError(
                f"no price is known for model {model!r}; priced models: {', '.join(self.prices)}"
            )


DEFAULT_STUDY = StudyConfig()
