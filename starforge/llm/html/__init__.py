"""HTML-to-text conversion that lays out visible content like a text-mode browser."""
