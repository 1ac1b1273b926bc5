"""Analyses of a shared pixel canvas on which every user may place one pixel every five minutes.

In all analyses, duplicate rows are counted, null ``user_id`` values are treated as a single user, and strings
use binary collation.
"""
