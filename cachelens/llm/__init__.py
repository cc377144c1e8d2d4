"""Preparing text collections for language-model training: filters, near and exact
deduplication, benchmark decontamination, personal data, page text, chats and mixing."""
