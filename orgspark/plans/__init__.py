"""The organisation's questions, each as a DataFrame plan over the source extracts."""
