"""A mock transport adapter for ``requests``, so tests never open a socket."""

import io
from collections.abc import Callable

import requests


def mock_responses(
    session: requests.Session,
    handler: Callable[[requests.PreparedRequest], tuple[int, str]],
) -> requests.Session:
    class MockAdapter(requests.adapters.BaseAdapter):
        def send(self, request, **kwargs):
            response = requests.Response()
            response.status_code, body = handler(request)
            response.raw, response.url, response.request = (
                io.BytesIO(body.encode()),
                request.url,
                request,
            )
            return response

        def close(self):
            """No-op: there is no connection to close."""

    session.mount("https://", MockAdapter())
    return session
