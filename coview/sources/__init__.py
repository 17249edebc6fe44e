"""Where data comes from and goes to: daily scans, interaction exports, stores."""
