"""Canned API replies for tests of the REST feed source."""

from __future__ import annotations

import json
import os


class FolderTransport:
    """Serves canned replies from a folder, for tests.

    ``login.json`` answers the login. For a day ``d``, ``d.json`` is the body
    and the optional ``d.status`` lists comma-separated status codes returned
    on successive attempts (the last one repeats). Every request is appended
    to ``requests.log`` so tests can check methods, bodies and headers.
    """

    def __init__(self, root: str):
        self.root = root
        self.attempts: dict[str, int] = {}

    def request(self, method: str, url: str, body: dict, headers: dict) -> tuple[int, str]:
        with open(os.path.join(self.root, "requests.log"), "a", encoding="utf-8") as log:
            log.write(json.dumps({"method": method, "url": url, "body": body, "headers": headers}) + "\n")
        if "date" not in body:
            return 200, _read(os.path.join(self.root, "login.json"))
        day = body["date"]
        n = self.attempts.get(day, 0)
        self.attempts[day] = n + 1
        codes = _read(os.path.join(self.root, f"{day}.status"), "200").strip().split(",")
        status = int(codes[min(n, len(codes) - 1)])
        payload = _read(os.path.join(self.root, f"{day}.json"), "") if status == 200 else "<html>error</html>"
        return status, payload


def _read(path: str, default: str | None = None) -> str:
    if default is not None and not os.path.exists(path):
        return default
    with open(path, encoding="utf-8") as f:
        return f.read()
