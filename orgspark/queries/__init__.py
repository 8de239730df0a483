"""Query files shipped with the package."""
