"""Column builders and the policy values the rules compare against."""
