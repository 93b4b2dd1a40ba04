"""Tests for the corpus operators. All texts, chats, addresses, numbers and credentials in them are synthetic."""
