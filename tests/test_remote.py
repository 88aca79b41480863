"""Tests for rate limiting, retries and the HTTP clients. No test opens a connection; hosts and the API key are fake."""

import io
import json
import time
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from email import message_from_string
from email.utils import formatdate
from urllib.response import addinfourl

import pytest

from ownerline.operators.remote import (
    ServiceOverloadedError,
    RateLimit,
    RateLimitedCaller,
    FatalServiceError,
    RetryableError,
)
from ownerline.sources.web import ModelClient, PageClient

REQUEST = {"model": "gpt-5", "tool": "code_interpreter", "prompt": "Who owns it?"}


def test_threads_share_per_task_rate_limit():
    caller = RateLimitedCaller(
        lambda request: "ok", RateLimit(calls_per_minute=6000, tasks=2)
    )
    start_time = time.monotonic()
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(caller, [{}] * 21))
    assert time.monotonic() - start_time >= 20 * 0.02


@pytest.mark.parametrize(
    ("failure", "attempts"),
    [(RetryableError("busy", 0.05), 3), (ValueError("busy"), 1)],
)
def test_retries_only_transient_errors(failure, attempts):
    def fail(request):
        raise failure

    start_time = time.monotonic()
    outcome = RateLimitedCaller(
        fail, RateLimit(calls_per_minute=1e9, attempts=3, backoff_s=0)
    )({})
    assert (outcome["result"], outcome["error"], outcome["attempts"]) == (
        None,
        "busy",
        attempts,
    )
    assert time.monotonic() - start_time >= 0.05 * (attempts - 1)


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that stubs the HTTPS transport with a canned response and returns the captured requests."""

    def stub_transport(status: int, headers: str = "") -> list:
        sent_requests = []

        def https_open(handler, request):
            sent_requests.append(request)
            response = addinfourl(
                io.BytesIO('{"ok": "é"}'.encode()),
                message_from_string(headers),
                request.full_url,
                status,
            )
            response.msg = "canned"
            return response

        monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", https_open)
        monkeypatch.setenv("MODEL_KEY", "made-up-key")
        return sent_requests

    return stub_transport


def test_model_client_posts_prompt_tool_and_api_key(answer_with):
    sent_requests = answer_with(200)
    assert (
        ModelClient("https://model.example/responses", "MODEL_KEY")(REQUEST)
        == '{"ok": "é"}'
    )
    body = json.loads(sent_requests[0].data)
    assert (body["model"], body["input"], body["tools"][0]["type"]) == (
        "gpt-5",
        "Who owns it?",
        "code_interpreter",
    )
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_http_429_is_retryable_and_400_is_not(answer_with):
    client = ModelClient("https://model.example/responses", "MODEL_KEY")
    answer_with(429, "Retry-After: 7")
    with pytest.raises(RetryableError) as exc_info:
        client(REQUEST)
    assert exc_info.value.retry_after_s == 7
    answer_with(400)
    with pytest.raises(urllib.request.HTTPError):
        client(REQUEST)


@pytest.mark.parametrize(
    ("status", "failure"),
    [(429, ServiceOverloadedError), (500, RetryableError), (401, FatalServiceError)],
)
def test_http_status_maps_to_error_type_without_leaking_api_key(
    answer_with, status, failure
):
    answer_with(status)
    with pytest.raises(failure) as exc_info:
        ModelClient("https://model.example/responses", "MODEL_KEY")(REQUEST)
    assert exc_info.type is failure and "made-up-key" not in str(exc_info.value)


@pytest.mark.parametrize(("ahead_s", "wait_s"), [(90, 90), (-90, 0), (None, 0)])
def test_retry_after_accepts_http_date(answer_with, ahead_s, wait_s):
    answer_with(
        503,
        f"Retry-After: {formatdate(time.time() + ahead_s, usegmt=True) if ahead_s else 'soon'}",
    )
    with pytest.raises(ServiceOverloadedError) as exc_info:
        ModelClient("https://model.example/responses", "MODEL_KEY")(REQUEST)
    assert exc_info.value.retry_after_s == pytest.approx(wait_s, abs=10)


@pytest.mark.parametrize(
    "url",
    [
        "https://127.0.0.1/",
        "https://10.1.2.3/x",
        "https://169.254.1.1/",
        "file:///etc/hosts",
    ],
)
def test_cited_urls_cannot_reach_private_addresses(answer_with, url):
    sent_requests = answer_with(200)
    with pytest.raises(ValueError, match="is not a"):
        PageClient()({"url": url})
    assert not sent_requests
