"""Audits and reports built on the pricing run and the clean usage history."""
