"""Reports on the health of topics, payloads and stored layers."""
