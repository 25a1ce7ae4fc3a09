"""Row-level expressions for URLs, HTML, terms, statuses and the wire format. None of them triggers a shuffle."""
