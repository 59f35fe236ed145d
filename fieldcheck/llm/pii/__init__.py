"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

``patterns``  regex and checksum detection, whose spans are always retained
``network``   a character-level BiLSTM-CRF and its training loop
``examples``  labelled training passages and data augmentation
``tagging``   inference over full texts in overlapping windows
``jobs``      the Spark jobs
"""
