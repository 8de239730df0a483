"""Writers: delimited text, JSON (flat and nested), XML and HTML, each with a read-back."""
