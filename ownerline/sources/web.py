"""HTTP clients that run on executors: one for a hosted model, one for cited web pages."""

import ipaddress
import json
import os
import socket
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from urllib.parse import urlsplit

from ownerline.operators.remote import (
    ServiceOverloadedError,
    FatalServiceError,
    RetryableError,
)
from ownerline.session import pickle_module_by_value

pickle_module_by_value(__name__)

_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
# Statuses that affect the whole client, not just one request: throttling, and an invalid or out-of-credit API key.
_OVERLOAD_STATUSES = (429, 503)
_REFUSAL_STATUSES = (401, 402)
_TOOL_OPTIONS = {"code_interpreter": {"container": {"type": "auto"}}}


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds. Return 0 if it is invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(mktime_tz(date) - time.time(), 0.0) if date else 0.0


def _send_request(
    request: urllib.request.Request,
    timeout_s: float,
    *handlers: urllib.request.BaseHandler,
) -> str:
    """Send a request and return the full response body. Raise ``RetryableError`` on overload, outage or timeout."""
    try:
        with urllib.request.build_opener(*handlers).open(
            request, timeout=timeout_s
        ) as response:
            return response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
    except urllib.error.HTTPError as exc:
        if exc.code not in _RETRYABLE_STATUSES:
            raise
        raise RetryableError(
            str(exc), _parse_retry_after(exc.headers.get("Retry-After", ""))
        ) from exc
    except OSError as exc:
        raise RetryableError(str(exc)) from exc


@dataclass(frozen=True)
class ModelClient:
    """Posts a prompt to an endpoint that takes ``model``, ``tools`` and ``input`` and returns a response object.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it never appears
    in query plans or logs.
    """

    endpoint: str
    key_variable: str
    timeout_s: float = 900

    def __call__(self, request: dict) -> str:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise FatalServiceError(f"{self.key_variable} is not set on the executor")
        tool = {"type": request["tool"], **_TOOL_OPTIONS.get(request["tool"], {})}
        body = json.dumps(
            {"model": request["model"], "tools": [tool], "input": request["prompt"]}
        ).encode()
        http_request = urllib.request.Request(
            self.endpoint, body, {"Content-Type": "application/json"}
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            return _send_request(http_request, self.timeout_s)
        except RetryableError as exc:
            if getattr(exc.__cause__, "code", None) in _OVERLOAD_STATUSES:
                raise ServiceOverloadedError(str(exc), exc.retry_after_s) from exc
            raise
        except urllib.error.HTTPError as exc:
            if exc.code in _REFUSAL_STATUSES:
                raise FatalServiceError(
                    f"the service refuses the key in {self.key_variable}: {exc}"
                ) from exc
            raise


class _PublicHostsOnlyHandler(urllib.request.BaseHandler):
    """SSRF guard: cited URLs are model-generated, so neither they nor their redirects may reach the cluster network."""

    def default_open(self, request: urllib.request.Request) -> None:
        url = urlsplit(request.full_url)
        if url.scheme not in ("http", "https"):
            raise ValueError(f"{request.full_url} is not a web address")
        addresses = [
            ipaddress.ip_address(addr_info[4][0])
            for addr_info in socket.getaddrinfo(url.hostname, None)
        ]
        if not all(address.is_global for address in addresses):
            raise ValueError(f"{url.hostname} is not a public host")


@dataclass(frozen=True)
class PageClient:
    """Fetches the page at a request's ``url``."""

    timeout_s: float = 30

    def __call__(self, request: dict) -> str:
        http_request = urllib.request.Request(
            request["url"], headers={"User-Agent": "ownerline source check"}
        )
        return _send_request(http_request, self.timeout_s, _PublicHostsOnlyHandler())
