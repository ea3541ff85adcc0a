"""A fake HTTP server for `HttpTransport` that logs every request without opening a port."""

import hashlib
import json
import time
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

from statmill.sources.transports import HttpTransport


class FakeFileServer:
    """Serve files by name for any host. `<name>.crash` and `<name>.busy` files inject failures.

    `validator` is the header used for conditional requests: 'ETag', 'Last-Modified' or None.
    """

    def __init__(self, root_dir: Path, validator: str | None = "ETag"):
        self.files = root_dir / "served"
        self._log = root_dir / "requests.log"
        self.files.mkdir()
        self._log.touch()
        self._n_seen = 0
        files_dir, log_path = self.files, self._log
        conditional_header = {
            "ETag": "If-none-match",
            "Last-Modified": "If-modified-since",
        }.get(validator)

        def open_url(request, timeout):
            name = request.full_url.rpartition("/")[2]
            if (files_dir / f"{name}.crash").exists():
                raise SystemError("The executor is lost")
            status, body, headers = 404, b"", {}
            if (files_dir / f"{name}.busy").exists():
                status = 429
                headers = {"Retry-After": (files_dir / f"{name}.busy").read_text()}
                (files_dir / f"{name}.busy").unlink()
            elif (files_dir / name).exists():
                status, body = 200, (files_dir / name).read_bytes()
                headers = (
                    {validator: hashlib.md5(body).hexdigest()} if validator else {}
                )
                if (
                    validator
                    and request.get_header(conditional_header) == headers[validator]
                ):
                    status, body = 304, b""
            entry = {
                "host": request.host,
                "name": name,
                "status": status,
                "at": time.monotonic(),
            }
            with log_path.open("a") as log_file:
                log_file.write(json.dumps(entry) + "\n")
            if status != 200:
                raise HTTPError(request.full_url, status, "", headers, None)
            return nullcontext(
                SimpleNamespace(status=200, headers=headers, read=lambda: body)
            )

        self._open_url = open_url

    def transport(self, **options) -> HttpTransport:
        defaults = {
            "partitions": 1,
            "threads": 1,
            "attempts": 1,
            "requests_per_second": None,
        }
        return HttpTransport(open_url=self._open_url, **defaults | options)

    def serve(self, contents: dict[str, str]) -> None:
        for name, content in contents.items():
            (self.files / name).write_text(content)

    def requests(self) -> list[SimpleNamespace]:
        """Return the requests logged since the last call."""
        lines = self._log.read_text().splitlines()[self._n_seen :]
        self._n_seen += len(lines)
        return [SimpleNamespace(**json.loads(line)) for line in lines]

    def statuses(self) -> list[tuple[str, int]]:
        return sorted((request.name, request.status) for request in self.requests())
