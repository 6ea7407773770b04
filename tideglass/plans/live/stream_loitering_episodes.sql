FROM {{loitering_episodes}}
