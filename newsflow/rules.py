"""Business rules for articles: category labels, default values and store limits."""

# Valid article categories, and the fallback used when classification fails.
CATEGORIES = (
    "IT_과학",
    "건강",
    "경제",
    "교육",
    "국제",
    "라이프스타일",
    "문화",
    "사건사고",
    "사회일반",
    "산업",
    "스포츠",
    "여성복지",
    "여행레저",
    "연예",
    "정치",
    "지역",
    "취미",
)
UNCLASSIFIED = "미분류"

# Chat models sometimes prefix their reply with this ("category:").
CATEGORY_REPLY_PREFIX = "카테고리:"

UNKNOWN_WRITER = "Unknown"

# Placeholder article for a message that cannot be decoded. Its other fields are empty.
PLACEHOLDER_TITLE = "오류 발생"
PLACEHOLDER_SUMMARY = "메시지 파싱 중 오류가 발생했습니다"

# HTML class attribute of the paragraphs that contain the article body.
BODY_CLASS = "content_text text-l"

# Maximum column lengths in the store, in characters.
STORE_LIMITS = {"title": 200, "writer": 255, "url": 200, "category": 50}

MODEL_INPUT_TOKENS = 5000
KEYWORDS_PER_ARTICLE = 5
EMBEDDING_SIZE = 1536
REPORT_SIZE = 10

# All timestamps and dates are in Seoul local time.
UTC_OFFSET = "+09:00"
