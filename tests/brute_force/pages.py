"""Reference implementation that verifies claims one at a time using the standard library's HTML parser."""

import re
import unicodedata
from collections import defaultdict
from functools import cache
from html.parser import HTMLParser

import regex

from ownerline.functions.names import NAME_STOP_WORDS
from tests.brute_force.responses import urls


class _PassageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.passages, self._hidden = [""], False

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self._hidden = tag in ("script", "style")

    def handle_endtag(self, tag):
        self._hidden = False
        if tag in ("br", "td", "th", "img"):
            self.passages[-1] += " "
        elif tag not in ("a", "b"):
            self.passages.append("")

    def handle_data(self, data):
        self.passages[-1] += "" if self._hidden else data


@cache
def _extract_passages(html: str) -> list[str]:
    parser = _PassageParser()
    parser.feed(html)
    parser.close()
    return parser.passages


@cache
def _normalize(text: str) -> str:
    words = regex.findall(
        r"[\p{L}\p{M}\p{Nd}]+",
        unicodedata.normalize("NFC", text).lower().replace(".", ""),
    )
    return " ".join(word for word in words if word not in NAME_STOP_WORDS)


def _mentions(text: str, name: str) -> bool:
    return bool(_normalize(name)) and f" {_normalize(name)} " in f" {_normalize(text)} "


def _covers_year(passage: str, year: int) -> bool:
    year_ranges = re.findall(r"(\d{4})(?:-|–| to )(\d{4})", passage) + re.findall(
        r"since (\d{4})()", passage
    )
    return any(int(start) <= year <= int(end or year) for start, end in year_ranges)


def _verify_claim(html: str, company_names: set[str], owner: str, year: int) -> str:
    page_text = " ".join(_extract_passages(html))
    if not any(_mentions(page_text, name) for name in company_names):
        return "off_topic"
    if not _mentions(page_text, owner):
        return "owner_absent"
    is_supported = any(
        _covers_year(passage, year) and _mentions(passage, owner)
        for passage in _extract_passages(html)
    )
    return "supported" if is_supported else "year_unconfirmed"


def verdicts(tables) -> list[dict]:
    fetches = sorted(
        tables["source_pages"],
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )
    pages_by_url = {
        fetch["url"]: fetch
        for fetch in fetches
        if fetch["status"] == 200 and fetch["html"]
    }
    urls_by_claim = defaultdict(set)
    names_by_company = defaultdict(set)
    rows = []
    for row in tables["panel_release"]:
        names_by_company[row["bvd_id"]].add(row["company_name"] or "")
        for role, owner in (
            ("parent", row["parent_company_name_orbis"]),
            ("guo", row["guo"]),
        ):
            if owner and row["year"] is not None:
                urls_by_claim[
                    row["model"], row["bvd_id"], row["year"], role, owner
                ] |= urls(row["sources"])
    for (model, bvd_id, year, role, owner), cited_urls in urls_by_claim.items():
        for url in cited_urls or [None]:
            page = pages_by_url.get(url)
            fallback_verdict = "unreachable" if url else "uncited"
            verdict = (
                _verify_claim(page["html"], names_by_company[bvd_id], owner, year)
                if page
                else fallback_verdict
            )
            claim = {
                "model": model,
                "bvd_id": bvd_id,
                "year": year,
                "role": role,
                "owner": owner,
            }
            rows.append(
                claim
                | {
                    "url": url,
                    "fetch_id": page and page["fetch_id"],
                    "verdict": verdict,
                }
            )
    return rows
